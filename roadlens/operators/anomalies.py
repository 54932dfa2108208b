"""Anomaly detection on hourly series: weekday-hour z-scores and a seeded isolation forest.

Findings share one shape: ``route_id, timestamp, anomaly_type, score,
observed_value, expected_value, method``.
"""

from __future__ import annotations

import sys

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import ship_by_value
from roadlens.functions.expressions import nz, round_half_even, weekday_monday0
from roadlens.operators.features import calendar_columns, time_features, weekly_profile

ship_by_value(sys.modules[__name__])

FINDING_COLUMNS = ["route_id", "timestamp", "anomaly_type", "score", "observed_value", "expected_value", "method"]
FINDING_SCHEMA = (
    "route_id string, timestamp timestamp_ntz, anomaly_type string, score double, "
    "observed_value double, expected_value double, method string"
)


def zscore_anomalies(series: DataFrame, threshold: float = 2.75) -> DataFrame:
    """Hours far from the mean of the same weekday and hour on that route.

    The point is part of its own bucket. A bucket std that is missing or zero
    falls back to the route's std, then to 1. A route's at most 168 buckets are summed up
    into one row, which a hash join by route looks up, so the series is neither moved nor sorted.
    """
    s = series.withColumn("bucket", 24 * weekday_monday0("timestamp") + F.hour("timestamp"))
    y = F.col("vehicle_count")
    buckets = s.groupBy("route_id", "bucket").agg(F.avg(y).alias("mu"), F.stddev_samp(y).alias("sd"))
    listed = buckets.groupBy("route_id").agg(F.map_from_entries(F.collect_list(F.struct("bucket", F.struct("mu", "sd")))).alias("found"))
    week = F.transform(F.sequence(F.lit(0), F.lit(7 * 24 - 1)), lambda b: F.try_element_at("found", b))
    route = s.groupBy("route_id").agg(F.stddev_samp(y).alias("route_sd"))
    normal = route.join(listed, "route_id").select("route_id", "route_sd", week.alias("week"))
    s = s.join(normal.hint("shuffle_hash"), "route_id").withColumn("normal", F.get("week", F.col("bucket")))
    s = s.select("route_id", "timestamp", "vehicle_count", F.col("normal.mu").alias("mu"), nz("normal.sd", "route_sd", 1.0).alias("sd"))
    s = s.withColumn("z", (F.col("vehicle_count") - F.col("mu")) / F.col("sd"))
    return s.where(F.abs("z") >= threshold).select(
        "route_id",
        "timestamp",
        F.when(F.col("vehicle_count") > F.col("mu"), "spike").otherwise("drop").alias("anomaly_type"),
        round_half_even(F.abs("z"), 3).alias("score"),
        round_half_even("vehicle_count", 2).alias("observed_value"),
        round_half_even("mu", 2).alias("expected_value"),
        F.lit("zscore").alias("method"),
    )


def normal_volumes(series: DataFrame) -> DataFrame:
    """(``route_id``, ``dow``, ``hour``, ``mean_volume``, ``sd``): what is normal for a weekday and hour on each route.

    Where a bucket's deviation is missing or next to nothing, the route's stands in for it, then 1.
    """

    def some(sd: str) -> F.Column:
        return F.when(F.col(sd) >= 1e-9, F.col(sd))

    route = series.groupBy("route_id").agg(F.stddev_samp("vehicle_count").alias("route_sd"))
    sd = F.coalesce(some("std_volume"), some("route_sd"), F.lit(1.0))
    return weekly_profile(series).join(route, "route_id").select("route_id", "dow", "hour", "mean_volume", sd.alias("sd"))


def unusual_readings(obs: DataFrame, normal: DataFrame, threshold: float = 2.75) -> DataFrame:
    """Readings at least ``threshold`` deviations from the normal volume of their route, weekday and hour.

    Each reading is judged by itself, so this works on tables and streams alike. Readings
    without a count or a normal volume give nothing.
    """
    z = (F.col("vehicle_count") - F.col("mean_volume")) / F.col("sd")
    judged = calendar_columns(obs.where(~F.isnan("vehicle_count"))).join(normal, ["route_id", "dow", "hour"])
    return judged.withColumn("z", z).where(F.abs("z") >= threshold).select(
        "id",
        "route_id",
        "timestamp",
        F.when(F.col("z") > 0, "spike").otherwise("drop").alias("anomaly_type"),
        F.abs("z").alias("score"),
        F.col("vehicle_count").alias("observed_value"),
        F.col("mean_volume").alias("expected_value"),
    )


# --------------------------------------------------------------------------- isolation forest

FOREST_FEATURES = ["vehicle_count", "hour", "dow", "is_weekend", "rolling_mean_3h", "rolling_std_6h"]
EULER_GAMMA = 0.5772156649015329


def _average_path(m: np.ndarray) -> np.ndarray:
    """Expected path length of an unsuccessful search among ``m`` points (Liu et al., 2008)."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


ROW_CHUNK = 256


def _grow_forest(samples: np.ndarray, rng: np.random.Generator, max_depth: int) -> tuple[list, np.ndarray]:
    """Grows every tree of the forest at once, one depth level at a time.

    ``samples`` is (trees, psi, features): each tree's rows. A level's nodes are numbered
    through all trees; node ``i`` has children ``2i`` and ``2i + 1`` on the next level. A node is a leaf
    when it holds at most one row, all its rows are equal, or ``d`` is the
    maximum depth; an inner node splits a random non-constant feature at a
    uniform point between that feature's min and max in the node.

    Returns the split feature (-1 for none) and cut of every node of levels ``0 .. max_depth - 1``
    (flattened tree-major) and, for the deepest level, the path length of every
    node: a row ending in a leaf at depth ``d`` of size ``m`` scores
    ``d + c(m)``, and every node below a leaf inherits that leaf's length, so a
    row can simply walk down all levels.
    """
    trees, psi, width = samples.shape
    cells = samples.reshape(-1)
    # The first cell of every row still in an inner node, in the order of their nodes.
    row, node = np.arange(trees * psi) * width, np.repeat(np.arange(trees), psi)
    splits = []
    fixed = length = None
    nodes = trees
    for d in range(max_depth + 1):
        value = d + _average_path(np.bincount(node, minlength=nodes))
        feature, cut = np.full(nodes, -1), np.zeros(nodes)
        if d < max_depth:
            liking, point = rng.random((nodes, width)), rng.random(nodes)
            row, node = _split_nodes(cells, row, node, liking, point, feature, cut)
        leaf = feature < 0
        if d == 0:
            fixed, length = leaf, value
        else:
            inherited = np.repeat(fixed, 2)
            length = np.where(inherited, np.repeat(length, 2), value)
            fixed = inherited | leaf
        if d < max_depth:
            splits.append((feature, cut))
            nodes *= 2
    return splits, length


def _split_nodes(
    cells: np.ndarray, row: np.ndarray, node: np.ndarray, liking: np.ndarray, point: np.ndarray, feature: np.ndarray, cut: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Splits each node at its best liked feature that is not constant there, set in ``feature`` with its ``cut``.

    Features are tried in the order of ``liking``, so most are never looked at. Returns the rows
    of the nodes that were split and their nodes on the next level, in the order of these.
    """
    rows, children = [], []
    for _ in range(liking.shape[1]):
        if not len(node):
            break
        starts = np.flatnonzero(node[1:] != node[:-1]) + 1
        starts = np.concatenate([[0], starts])
        sizes, ids = np.diff(starts, append=len(node)), node[starts]
        tried = liking[ids].argmax(axis=1)
        values = cells[row + np.repeat(tried, sizes)]
        low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        varied = high > low
        low, high = np.where(np.isfinite(low), low, 0.0), np.where(np.isfinite(high), high, 0.0)
        cuts = low + point[ids] * (high - low)
        feature[ids[varied]], cut[ids[varied]] = tried[varied], cuts[varied]
        liking[ids, tried] = -1.0
        split = np.repeat(varied, sizes)
        moved = np.flatnonzero(split)
        rows.append(row[moved])
        children.append((2 * node + (values >= np.repeat(cuts, sizes)))[moved])
        # A node with one row is constant in every feature.
        constant = np.flatnonzero(np.repeat(~varied & (sizes > 1), sizes))
        row, node = row[constant], node[constant]
    if not rows:
        return row, node
    row, node = np.concatenate(rows), np.concatenate(children)
    # Sorting short integers takes a fraction of the time.
    order = np.argsort(node.astype(np.uint16) if 2 * len(point) <= 2**16 else node, kind="stable")
    return row[order], node[order]


def _packed(x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.uint64]]:
    """Rows and cuts as 64-bit words that one subtraction compares: ``(rows, cuts, guards)`` of each word.

    Each feature has a field with the rank of its value among the cuts, and a guard bit above
    it, which is set in the rows. A cut has its rank in its own feature's field and 0
    elsewhere, so the difference keeps all guards just where the row's value is not below the cut.
    Hours, weekdays and three measured features take one word.
    """
    words, used = [], 64
    for f in range(x.shape[1]):
        mine = np.flatnonzero(feature == f)
        values, place = np.unique(x[:, f], return_inverse=True)
        at = np.searchsorted(values, cut[mine])
        rank = np.cumsum(np.bincount(at, minlength=len(values) + 1) > 0)
        bits = int(rank[-1]).bit_length()
        if used + bits + 1 > 64:
            words.append([np.zeros(len(x), np.uint64), np.zeros(len(cut), np.uint64), np.uint64(0)])
            used = 0
        word, guard = words[-1], np.uint64(1 << (used + bits))
        # A missing value is below every cut, as no comparison with it holds.
        ranks = np.where(np.isnan(x[:, f]), 0, rank[place]).astype(np.uint64)
        word[0] |= (ranks << np.uint64(used)) | guard
        word[1][mine] = rank[at].astype(np.uint64) << np.uint64(used)
        word[2] |= guard
        used += bits + 1
    return [tuple(word) for word in words]


def _path_lengths(x: np.ndarray, splits: list, length: np.ndarray, trees: int) -> np.ndarray:
    """Sum of every row's path lengths through all trees.

    Rows walk down all trees at once, a chunk of rows at a time in the same buffers, so
    memory stays at ``trees x ROW_CHUNK`` whatever the length of the series.
    """
    n = x.shape[0]
    if not splits:
        return np.full(n, length.sum())
    words = _packed(x, *(np.concatenate(parts) for parts in zip(*splits)))
    ends = np.cumsum([len(cut) for _, cut in splits])[:-1]
    # Only whole chunks, so that equal rows get the same sum to the last bit.
    spare = -n % ROW_CHUNK
    words = [(np.pad(rows, (0, spare)), np.split(cuts, ends), guards) for rows, cuts, guards in words]
    out = np.empty(n + spare)
    node, rest = np.empty((trees, ROW_CHUNK), np.int64), np.empty((trees, ROW_CHUNK), np.uint64)
    right, lengths = np.empty((trees, ROW_CHUNK), bool), np.empty((trees, ROW_CHUNK))
    for start in range(0, n, ROW_CHUNK):
        chunk = slice(start, start + ROW_CHUNK)
        node[:] = np.arange(trees)[:, None]
        # Every index is in range; with "clip" numpy fills the buffers without a copy.
        for level in range(len(splits)):
            right[:] = True
            for rows, cuts, guards in words:
                cuts[level].take(node, out=rest, mode="clip")
                np.subtract(rows[chunk], rest, out=rest)
                rest &= guards
                right &= rest == guards
            node += node
            node += right
        length.take(node, out=lengths, mode="clip")
        out[chunk] = lengths.sum(axis=0)
    return out[:n]


def isolation_scores(x: np.ndarray, trees: int = 200, max_samples: int = 256, seed: int = 42) -> np.ndarray:
    """Isolation-forest anomaly score in (0, 1] of every row; higher is more isolated.

    Each tree is grown on ``min(max_samples, n)`` rows drawn without
    replacement; every row is then scored through all trees.
    """
    n = x.shape[0]
    psi = min(max_samples, n)
    max_depth = int(np.ceil(np.log2(max(psi, 2))))
    rng = np.random.default_rng(seed)
    samples = np.stack([x[rng.choice(n, size=psi, replace=False)] for _ in range(trees)])
    splits, length = _grow_forest(samples, rng, max_depth)
    mean_path = _path_lengths(x, splits, length, trees) / trees
    c = _average_path(np.array([psi]))[0]
    if c <= 0:
        return np.ones(n)
    return np.power(2.0, -mean_path / c)


def route_seed(route_id: str, seed: int) -> int:
    """A stable per-route seed (not Python's salted ``hash``)."""
    return (zlib.crc32(route_id.encode("utf-8")) ^ seed) & 0xFFFFFFFF


def _forest_group(trees: int, contamination: float, seed: int, min_points: int):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp", kind="mergesort").reset_index(drop=True)
        if len(pdf) < min_points:
            return pd.DataFrame()
        x = pdf[FOREST_FEATURES].to_numpy(dtype=float)
        scores = isolation_scores(x, trees=trees, seed=route_seed(str(pdf["route_id"].iloc[0]), seed))
        cut = np.percentile(scores, 100.0 * (1.0 - contamination))
        hit = pdf[scores > cut].copy()
        hit["raw_score"] = scores[scores > cut]
        return hit[["route_id", "timestamp", "vehicle_count", "rolling_mean_3h", "raw_score"]]

    return score


def isolation_forest_anomalies(
    series: DataFrame, contamination: float = 0.05, trees: int = 200, seed: int = 42, min_points: int = 20
) -> DataFrame:
    """The most isolated ``contamination`` share of each route's hours.

    Features are built natively; only the per-route fit and scoring run in a
    grouped pandas function. A route's group is its hourly series, bounded by
    the hours its history spans. Routes shorter than ``min_points`` have no findings.
    """
    feats = time_features(series)
    found = feats.select("route_id", "timestamp", *FOREST_FEATURES).groupBy("route_id").applyInPandas(
        _forest_group(trees, contamination, seed, min_points),
        "route_id string, timestamp timestamp_ntz, vehicle_count double, rolling_mean_3h double, raw_score double",
    )
    y, mean = F.col("vehicle_count"), F.col("rolling_mean_3h")
    same = F.abs(y - mean) <= F.lit(1e-9) * F.greatest(F.abs(y), F.abs(mean))
    kind = F.when(same, "sensor_error").when(y > mean, "spike").otherwise("drop")
    return found.select(
        "route_id",
        "timestamp",
        kind.alias("anomaly_type"),
        round_half_even("raw_score", 3).alias("score"),
        round_half_even(y, 2).alias("observed_value"),
        round_half_even(mean, 2).alias("expected_value"),
        F.lit("isolation_forest").alias("method"),
    )


def detect_anomalies(series: DataFrame) -> DataFrame:
    """Both methods merged: per route hour the higher score wins, a tie keeps the z-score."""
    both = zscore_anomalies(series).unionByName(isolation_forest_anomalies(series))
    prio = F.when(F.col("method") == "zscore", 0).otherwise(1)
    best = F.row_number().over(Window.partitionBy("route_id", "timestamp").orderBy(F.col("score").desc(), prio))
    return both.withColumn("r", best).where(F.col("r") == 1).drop("r")
