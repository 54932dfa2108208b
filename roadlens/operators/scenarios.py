"""What-if analysis as table operators: validate requests, baseline routes, compute impact.

A request scales a route's baseline volume and capacity by its scenario's
multipliers and intensity, then reads travel time off the Bureau of Public
Roads curve ``t(x) = 15 (1 + 0.15 x^4)`` minutes at volume/capacity ratio ``x``.
The closed form needs no time steps or randomness, so a whole table of
requests is one join of requests to per-route baselines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.expressions import round_half_even

# Scenario catalog: (volume multiplier, capacity multiplier, reroute share).
SCENARIOS = {
    "road_closure": (1.0, 0.35, 0.6),
    "rain": (0.92, 0.75, 0.1),
    "event": (1.45, 0.9, 0.25),
    "load_increase": (1.25, 1.0, 0.15),
}
DEFAULT_INTENSITY = 1.0
DEFAULT_DURATION = 3
INTENSITY_RANGE = (0.0, 5.0)
DURATION_RANGE = (1, 48)
FREE_FLOW_MINUTES = 15.0
SWEEP_INTENSITIES = [i / 2 for i in range(11)]
MAX_DIVERTED_SHARE = 0.9


def _catalog_value(name: Column, slot: int) -> Column:
    pairs = []
    for key, values in SCENARIOS.items():
        pairs += [F.lit(key), F.lit(values[slot])]
    return F.create_map(*pairs)[name]


def scenario_catalog(runs: DataFrame) -> DataFrame:
    """The scenarios a caller can choose, in order, with their multipliers and how often stored runs used them."""
    rows = [(name, position, *values) for position, (name, values) in enumerate(SCENARIOS.items(), 1)]
    catalog = runs.sparkSession.createDataFrame(
        rows, "scenario_type string, position int, volume_mult double, capacity_mult double, reroute_share double"
    )
    used = runs.groupBy("scenario_type").agg(F.count(F.lit(1)).alias("runs"), F.max("created_at").alias("last_run_at"))
    return catalog.join(used, "scenario_type", "left").fillna(0, ["runs"])


def check_requests(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Every request with defaults resolved, a validity flag and the first failed check.

    Checks in order: intensity in [0, 5], duration in [1, 48], a known scenario
    (exact spelling) and a route that has an hourly series.
    """
    known = series.select(F.col("route_id").alias("known_route")).distinct()
    intensity = F.coalesce(F.col("intensity"), F.lit(DEFAULT_INTENSITY))
    duration = F.coalesce(F.col("duration_hours"), F.lit(DEFAULT_DURATION))
    r = requests.withColumn("intensity", intensity).withColumn("duration_hours", duration.cast("int"))
    r = r.join(known, F.col("route_id") == F.col("known_route"), "left")
    lo, hi = INTENSITY_RANGE
    dlo, dhi = DURATION_RANGE
    reason = (
        F.when(~F.col("intensity").between(lo, hi) | F.isnan("intensity"), "intensity_out_of_range")
        .when(~F.col("duration_hours").between(dlo, dhi), "duration_out_of_range")
        .when(F.col("scenario_type").isNull() | ~F.col("scenario_type").isin(list(SCENARIOS)), "unknown_scenario")
        .when(F.col("known_route").isNull(), "unknown_route")
    )
    r = r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return r.select(
        "*",
        F.when(F.col("valid"), _catalog_value(F.col("scenario_type"), 0)).alias("volume_mult"),
        F.when(F.col("valid"), _catalog_value(F.col("scenario_type"), 1)).alias("capacity_mult"),
        F.when(F.col("valid"), _catalog_value(F.col("scenario_type"), 2)).alias("reroute_share"),
    ).drop("known_route")


def route_baselines(series: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Baseline volume V (mean) and capacity max(p95, 1.05 V, 1) of every route.

    The exact p95 interpolates linearly between sorted values and holds one
    route's series in memory; ``approximate`` uses a mergeable quantile sketch
    instead, for very long histories.
    """
    y = F.col("vehicle_count")
    q = F.percentile_approx(y, 0.95, accuracy) if approximate else F.percentile(y, F.lit(0.95))
    g = series.groupBy("route_id").agg(F.avg(y).alias("baseline_volume"), q.cast("double").alias("p95"))
    return g.select(
        "route_id",
        "baseline_volume",
        F.greatest(F.col("p95"), F.col("baseline_volume") * 1.05, F.lit(1.0)).alias("capacity"),
    )


def _travel_time(x: Column) -> Column:
    return F.lit(FREE_FLOW_MINUTES) * (F.lit(1.0) + 0.15 * F.pow(F.greatest(F.lit(0.0), x), 4))


def impact_columns(df: DataFrame) -> DataFrame:
    """Adds unrounded projected volume ``v_new`` and the three impact measures.

    Expects ``baseline_volume``, ``capacity``, ``intensity``, ``volume_mult`` and
    ``capacity_mult``.
    """
    i = F.col("intensity")
    v = F.col("baseline_volume")
    c = F.col("capacity")
    v_new = v * (F.lit(1.0) + (F.col("volume_mult") - 1.0) * i)
    c_new = c * F.greatest(F.lit(0.05), F.lit(1.0) - (F.lit(1.0) - F.col("capacity_mult")) * i)
    x = v / c
    x_new = v_new / c_new
    t, t_new = _travel_time(x), _travel_time(x_new)
    return (
        df.withColumn("v_new", v_new)
        .withColumn("delay_raw", F.greatest(F.lit(0.0), t_new - t))
        .withColumn("change_raw", F.lit(100.0) * (t_new - t) / t)
        .withColumn("impact_raw", F.lit(100.0) * (x_new - x) / F.greatest(x, F.lit(1e-6)))
    )


def _rounded_impact() -> list[Column]:
    return [
        round_half_even("baseline_volume", 1).alias("baseline_volume"),
        round_half_even("v_new", 1).alias("projected_volume"),
        round_half_even("impact_raw", 1).alias("congestion_impact_pct"),
        round_half_even("delay_raw", 1).alias("delay_minutes"),
        round_half_even("change_raw", 1).alias("travel_time_change_pct"),
    ]


def valid_with_impact(checked: DataFrame, baselines: DataFrame) -> DataFrame:
    return impact_columns(checked.where(F.col("valid")).join(baselines, "route_id", "inner"))


def scenario_impact(checked: DataFrame, baselines: DataFrame) -> DataFrame:
    """Congestion, delay and travel-time impact of each valid request, rounded to 1 place."""
    return valid_with_impact(checked, baselines).select("request_id", "route_id", "scenario_type", *_rounded_impact())


def _diverted(alternates: Column) -> Column:
    share = F.least(F.col("reroute_share") * F.col("intensity"), F.lit(MAX_DIVERTED_SHARE))
    return F.col("v_new") * share / F.size(alternates).cast("double")


def diverted_load(checked: DataFrame, baselines: DataFrame) -> DataFrame:
    """The diverted volume spread evenly over each request's listed alternates, in list order.

    Repeats, unknown routes and the route itself are kept as listed.
    """
    df = valid_with_impact(checked, baselines).where(F.size("affected_alternate_routes") > 0)
    df = df.select("*", F.posexplode("affected_alternate_routes").alias("position", "alt"))
    return df.select(
        "request_id",
        F.col("position").cast("int"),
        F.col("alt").alias("route_id"),
        round_half_even(_diverted(F.col("affected_alternate_routes")), 1).alias("additional_volume"),
    )


def detour_congestion(checked: DataFrame, baselines: DataFrame) -> DataFrame:
    """Load and delay on each alternate route of a request once the diverted traffic has arrived.

    The request's own route and alternates without a baseline are left out, though they
    take their share. An alternate listed repeatedly takes as many shares.
    """
    df = valid_with_impact(checked, baselines).where(F.size("affected_alternate_routes") > 0)
    share = _diverted(F.col("affected_alternate_routes")).alias("share")
    added = (
        df.select("request_id", "route_id", share, F.explode("affected_alternate_routes").alias("alternate_id"))
        .where(F.col("alternate_id") != F.col("route_id"))
        .groupBy("request_id", "alternate_id")
        .agg(F.sum("share").alias("additional_volume"))
    )
    before = F.col("baseline_volume") / F.col("capacity")
    after = (F.col("baseline_volume") + F.col("additional_volume")) / F.col("capacity")
    return added.join(baselines.withColumnRenamed("route_id", "alternate_id"), "alternate_id").select(
        "request_id",
        "alternate_id",
        "additional_volume",
        before.alias("load_before"),
        after.alias("load_after"),
        F.greatest(F.lit(0.0), _travel_time(after) - _travel_time(before)).alias("delay_minutes"),
        (after > 1).alias("overloaded"),
    )


def what_if(checked: DataFrame, baselines: DataFrame) -> DataFrame:
    """One result row per valid request: impact, diverted load per alternate and a narrative."""
    df = valid_with_impact(checked, baselines)
    alts = F.coalesce(F.col("affected_alternate_routes"), F.array().cast("array<string>"))
    per_alt = round_half_even(_diverted(alts), 1)
    affected = F.transform(
        alts,
        lambda a: F.struct(
            a.alias("route_id"),
            per_alt.alias("additional_volume"),
            F.format_string("Takes about %s extra vehicles per hour diverted from route %s.", F.format_number(per_alt, 1), F.col("route_id")).alias("note"),
        ),
    )
    narrative = F.format_string(
        "Scenario %s on route %s at intensity %s for %d hours: volume %s -> %s vehicles per hour, delay +%s minutes.",
        F.col("scenario_type"),
        F.col("route_id"),
        F.format_number(F.col("intensity"), 2),
        F.col("duration_hours"),
        F.format_number(round_half_even("baseline_volume", 1), 1),
        F.format_number(round_half_even("v_new", 1), 1),
        F.format_number(round_half_even("delay_raw", 1), 1),
    )
    return df.select(
        "request_id",
        "route_id",
        "scenario_type",
        *_rounded_impact(),
        affected.alias("affected_routes"),
        narrative.alias("narrative"),
        "intensity",
        "duration_hours",
        "affected_alternate_routes",
    )


def capacity_profile(profile: DataFrame, baselines: DataFrame) -> DataFrame:
    """Share of each route's capacity in use per weekday and hour, and the travel time it implies.

    ``profile`` is the weekday-hour volume profile, ``baselines`` the route
    baselines; the travel time is the what-if curve at the hour's
    volume/capacity ratio, in minutes.
    """
    j = profile.join(baselines.select("route_id", "capacity"), "route_id", "inner")
    x = F.col("mean_volume") / F.col("capacity")
    return j.select(
        "route_id",
        "dow",
        "hour",
        "mean_volume",
        "capacity",
        x.alias("utilization"),
        _travel_time(x).alias("travel_time_minutes"),
    )


def scenario_sweep(baselines: DataFrame, intensities: list[float] | None = None) -> DataFrame:
    """Every route under every scenario across a grid of intensities.

    The scenario-intensity grid is a fixed literal array exploded on each
    route row, so there is no join at all.
    """
    grid = [
        F.struct(F.lit(name).alias("scenario_type"), F.lit(float(i)).alias("intensity"))
        for name in SCENARIOS
        for i in (intensities or SWEEP_INTENSITIES)
    ]
    df = baselines.select("*", F.explode(F.array(*grid)).alias("g")).select("*", "g.scenario_type", "g.intensity")
    df = df.withColumn("volume_mult", _catalog_value(F.col("scenario_type"), 0)).withColumn(
        "capacity_mult", _catalog_value(F.col("scenario_type"), 1)
    )
    return impact_columns(df).select("route_id", "scenario_type", "intensity", *_rounded_impact())


LEAST_CURVE_READINGS = 8
MOST_CURVE_LOAD = 1.5


def delay_curve(obs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Fits the travel-time curve ``a (1 + alpha x^4)`` to each route's measured speeds.

    ``x`` is a reading's volume as a share of the route's capacity, and the travel time is
    the minutes that a kilometre took. Least squares of the time on ``x^4`` comes from
    sums that combine before the shuffle. Routes with too few usable readings, or with all
    of them at one load, get no curve; a curve without a positive free-flow time has no
    ``alpha``.
    """
    load = F.greatest(F.lit(0.0), F.col("vehicle_count") / F.col("capacity"))
    measured = obs.where((F.col("avg_speed") > 0) & (F.col("avg_speed") < float("inf")) & ~F.isnan("vehicle_count"))
    used = (
        measured.join(baselines.select("route_id", "capacity"), "route_id")
        .select("route_id", load.alias("x"), (60.0 / F.col("avg_speed")).alias("minutes"))
        .where(F.col("x") <= MOST_CURVE_LOAD)
    )
    x4 = F.pow("x", F.lit(4.0))
    fits = used.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.min("x") < F.max("x")).alias("varies"),
        F.regr_intercept("minutes", x4).alias("intercept"),
        F.regr_slope("minutes", x4).alias("slope"),
    )
    fitted = (F.col("readings") >= LEAST_CURVE_READINGS) & F.col("varies")
    return baselines.select("route_id").join(fits, "route_id", "left").select(
        "route_id",
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        F.when(fitted, F.col("intercept")).alias("free_flow_min_per_km"),
        F.when(fitted & (F.col("intercept") > 0), F.col("slope") / F.col("intercept")).alias("alpha"),
    )
