"""Groups documents whose word shingles nearly agree, by circulant MinHash and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import Words, join_hashes, mix, row_keys, rows_of, text_pieces, words_of
from roadlens.llm.filters import HashFilter, without_keys
from roadlens.operators.components import connected_components
from roadlens.sources.tables import materialize, read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A pair at 80 percent similarity shares a band of 6 with probability 0.26, so
# it stays out of all 42 bands 3 times in a million; a pair at 30 percent gets in 3 times in 100.
BAND_ROWS = 6
BANDS = 42
UNIVERSE_BITS = 20
# Documents compared with one copy of a pivot's set.
MEMBERS_PER_TASK = 500
# Band members still apart from the largest component: up to so many, they are paired one by one.
FEW = 8


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and where each row's begin.

    A row with fewer words than a shingle has its whole word sequence as its one
    shingle; a row without words has none.
    """
    own, n_words = rows_of(words.offsets), np.diff(words.offsets)
    hashes = join_hashes(words.hashes, size)
    whole = own[: len(hashes)] == own[size - 1 :] if len(hashes) else np.zeros(0, bool)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    sequences = [join_hashes(words.hashes[words.offsets[r] : words.offsets[r + 1]], int(n_words[r]))[0] for r in short]
    hashes = np.append(hashes[whole], mix(np.array(sequences, np.uint64) + np.uint64(size)))
    own = np.append(own[: len(whole)][whole], short)
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(own[new], np.arange(len(n_words) + 1))


class Signer:
    """Circulant MinHash: all coordinates of a signature from two permutations of a hashed universe.

    The first permutation places each shingle; the second, shifted by k places in a
    circle, orders the places for coordinate k. A shingle's values for all k therefore
    lie side by side in one table, and a signature is the minimum over such runs.
    """

    def __init__(self) -> None:
        size = 1 << UNIVERSE_BITS
        second = np.argsort(mix(np.arange(1, size + 1, dtype=np.uint64))).astype(np.int32)
        circle = np.concatenate([second, second[: BANDS * BAND_ROWS]])
        self.runs = np.lib.stride_tricks.sliding_window_view(circle, BANDS * BAND_ROWS)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One hash per band of the set's signature."""
        places = (mix(shingles) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
        signature = np.full(BANDS * BAND_ROWS, np.iinfo(np.int32).max, np.int32)
        for start in range(0, len(places), 2048):
            np.minimum(signature, self.runs[places[start : start + 2048]].min(axis=0), out=signature)
        rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(BAND_ROWS):
            band = row_keys(band, rows[:, i])
        return band


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(``id``, ``n_shingles``, ``set_high``, ``set_low``, ``bands``) of each (id, text) row.

    Two sums over differently scrambled shingles stand for the whole set: equal sets
    have equal sums, and 128 bits keep different ones apart. Empty sets have no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer()
        for batch in batches:
            for texts in text_pieces(batch.column(1)):
                shingles, offsets = shingle_sets(words_of(texts, lower=True), size)
                sums = [
                    np.diff(np.append(np.uint64(0), np.cumsum(scrambled, dtype=np.uint64))[offsets]).view(np.int64)
                    for scrambled in (mix(shingles), mix(~shingles))
                ]
                parts = zip(offsets[:-1], offsets[1:])
                bands = [signer.bands(shingles[a:b]).view(np.int64) if b > a else [] for a, b in parts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(bands)),
                        pa.array(np.diff(offsets), pa.int64()),
                        *map(pa.array, sums),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_high", "set_low", "bands"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        sign, f"id {kind}, n_shingles bigint, set_high bigint, set_low bigint, bands array<bigint>"
    )


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(``id``, ``shingles``) of each (id, text) row: its sorted distinct shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column(1)):
                shingles, offsets = shingle_sets(words_of(texts, lower=True), size)
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(sets)), sets], ["id", "shingles"]
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(collect, f"id {kind}, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (``a``, ``b``) pairs whose full shingle sets are similar enough.

    The documents paired with one pivot ``a`` are dealt over as many tasks as their
    number needs, each of which gets the pivot's set once, before theirs.
    """
    deals = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("deals"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal")
    pivots = deals.select("a", copies, F.col("a").alias("id"), F.lit(False).alias("member"))
    dealt = F.pmod(F.xxhash64("b"), F.col("deals")).alias("deal")
    members = pairs.join(deals, "a").select("a", dealt, F.col("b").alias("id"), F.lit(True).alias("member"))
    work = pivots.unionByName(members).join(sets, "id").repartition("a", "deal").sortWithinPartitions("a", "deal", "member")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(0, np.uint64)
        for batch in batches:
            column = batch.column("shingles")
            shingles, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            similar = []
            for row, member in enumerate(batch.column("member").to_pylist()):
                own = shingles[offsets[row] : offsets[row + 1]]
                if not member:
                    pivot = own.copy()
                    continue
                shared = int((pivot[np.minimum(np.searchsorted(pivot, own), len(pivot) - 1)] == own).sum())
                if 100 * shared >= percent * (len(own) + len(pivot) - shared):
                    similar.append(row)
            chosen = pa.array(similar, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(c).take(chosen) for c in ("a", "id")], ["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return work.select("a", "id", "member", "shingles").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Returns ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Documents whose sets of ``size``-word shingles (A-Z in lower case) have at least
    ``percent`` of their union in common are linked; a component holds all documents
    that links connect, and carries its lowest id.

    Documents with equal sets first fold into one. The others meet in the bands of
    their signatures, where a large group joins up without forming its pairs: each
    document is compared with one pivot, then those still apart with a few members of
    the largest component in each of their bands. What is left are documents that share
    a band but no component; all of these are compared, in blocks where they are many.

    Null and empty texts have no shingles and stay alone. Repeated rows share a
    component. An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = materialize(signatures(docs, size), "signatures")
    same_set = ["set_high", "set_low", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"))
    sets = materialize(sets, "shingle_sets")
    places = sets.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    places = materialize(places.join(shared, "band"), "shared_bands")
    met = materialize(places.select("id").distinct(), "met")
    # A few documents too many do no harm here, so no text is moved to meet its id.
    picked = docs.where(HashFilter(met.select(F.xxhash64("id"))).column(F.xxhash64("id")))
    full = materialize(full_sets(picked, size).dropDuplicates(["id"]), "full_sets")

    components = places.select(F.col("id").alias("node"), F.col("id").alias("component")).distinct()
    links = None
    for partners in (_first_pivots, _band_pivots, _remaining):
        members = places.join(components, F.col("id") == F.col("node")).select("band", "id", "n_shingles", "component")
        members = materialize(members, "members")
        pairs = partners(members, percent)
        new = materialize(confirmed(materialize(pairs, "pairs"), full, percent), "similar")
        links = new if links is None else links.unionByName(new)
        if partners is _remaining:
            links = links.unionByName(materialize(crowd_links(members, full, percent), "crowd_links"))
        joined = connected_components(links)
        components = materialize(
            met.join(joined, F.col("id") == F.col("node"), "left").select(
                F.col("id").alias("node"), F.coalesce("component", "id").alias("component")
            ),
            "components",
        )
    named = sets.select(*same_set, "id").join(components, F.col("id") == F.col("node"), "left")
    named = named.select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, same_set, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _comparable(a: str, b: str, percent: int) -> Column:
    """Whether two set sizes allow the similarity at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _first_pivots(members: DataFrame, percent: int) -> DataFrame:
    """Pairs each document with the first of its bands' pivots, in one shuffled order for all bands."""
    pivots = members.groupBy("band").agg(F.min(F.struct(F.xxhash64("id").alias("rank"), "id", "n_shingles")).alias("pivot"))
    return (
        members.join(pivots, "band")
        .where((F.col("id") != F.col("pivot.id")) & _comparable("n_shingles", "pivot.n_shingles", percent))
        .groupBy(F.col("id").alias("b"))
        .agg(F.min("pivot").alias("pivot"))
        .select(F.col("pivot.id").alias("a"), "b")
    )


def _apart(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of bands with several components: those members outside the largest one, and all members."""
    largest = (
        members.groupBy("band", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("components"))
        .where("components > 1")
        .select("band", F.col("top.component").alias("largest"))
    )
    everyone = members.join(largest, "band")
    few = everyone.where("component != largest")
    return few.select("band", *(F.col(c).alias(f"few_{c}") for c in ("id", "n_shingles", "component"))), everyone


def _band_pivots(members: DataFrame, percent: int) -> DataFrame:
    """Pairs documents outside their bands' largest components with one member of each.

    Which member depends on the component the document is in now, so that later rounds try others.
    """
    few, everyone = _apart(members)
    rank = F.xxhash64("id", "band", "component")
    pivots = (
        everyone.where("component = largest").groupBy("band").agg(F.min(F.struct(rank.alias("rank"), "id", "n_shingles")).alias("pivot"))
    )
    return (
        few.join(pivots, "band")
        .where(_comparable("few_n_shingles", "pivot.n_shingles", percent))
        .select(F.col("pivot.id").alias("a"), F.col("few_id").alias("b"))
        .distinct()
    )


def _crowded(few: DataFrame) -> DataFrame:
    """Bands in which more than ``FEW`` members are apart from the largest component, and into how many blocks they go."""
    size = few.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > FEW)
    return size.select("band", F.ceil(F.col("n") / MEMBERS_PER_TASK).alias("deals"))


def _remaining(members: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a band but no component, except in crowded bands.

    Members of a band's largest component never meet each other, and at most ``FEW`` others
    meet them, so the pairs grow no faster than the members.
    """
    few, everyone = _apart(members)
    few = few.join(_crowded(few), "band", "left_anti")
    return (
        few.join(everyone, "band")
        .where((F.col("component") != F.col("few_component")) & _comparable("n_shingles", "few_n_shingles", percent))
        .select(F.least("id", "few_id").alias("a"), F.greatest("id", "few_id").alias("b"))
        .distinct()
    )


def crowd_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (``a``, ``b``) of crowded bands, found without forming their pairs as rows.

    The members apart from a band's largest component are dealt into blocks. Each block
    gets every member of the band once, and counts what it shares with the whole block.
    """
    few, everyone = _apart(members)
    crowded = _crowded(few)
    blocks = few.join(crowded, "band").select(
        "band", F.pmod(F.xxhash64("few_id"), F.col("deals")).alias("deal"), F.col("few_id").alias("id"), F.lit(False).alias("member")
    )
    deals = F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal")
    others = everyone.join(crowded, "band").select("band", deals, "id", F.lit(True).alias("member"))
    work = blocks.unionByName(others).join(sets, "id").repartition("band", "deal").sortWithinPartitions("band", "deal", "member")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, index = [], [], None
        for batch in batches:
            column, keys = batch.column("shingles"), batch.column("id")
            shingles, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            left, right = [], []
            for row, member in enumerate(batch.column("member").to_pylist()):
                own = shingles[offsets[row] : offsets[row + 1]]
                if not member:
                    if index is not None:
                        ids, parts, index = [], [], None
                    ids.append(keys[row].as_py())
                    parts.append(own.copy())
                    continue
                if index is None:
                    sizes = np.array([len(part) for part in parts])
                    owners, all_ = np.repeat(np.arange(len(parts)), sizes), np.concatenate(parts)
                    order = np.argsort(all_, kind="stable")
                    index = all_[order], owners[order]
                first, last = (np.searchsorted(index[0], own, side) for side in ("left", "right"))
                found = last - first
                at = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
                shared = np.bincount(index[1][at], minlength=len(parts))
                for other in np.flatnonzero(100 * shared >= percent * (sizes + len(own) - shared)):
                    if ids[other] != keys[row].as_py():
                        left.append(ids[other])
                        right.append(row)
            chosen = keys.take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(left, keys.type), chosen], ["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    return work.select("id", "member", "shingles").mapInArrow(compare, f"a {kind}, b {kind}")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group: that of the lowest id.

    A row repeated under its id stays once. Rows without an id stay unless a document
    with an id has the same text.
    """
    found = materialize(near_duplicates(docs), "near_duplicates")
    removed = found.where("doc_id != component_id").select("doc_id")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id").dropna()
    repeated = materialize(repeated, "repeated_ids")
    if repeated.isEmpty():
        return without_keys(docs, removed, "doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").join(removed.distinct(), "doc_id", "left_anti")
    once = once.dropDuplicates(["doc_id"]).select(*docs.columns)
    return without_keys(docs, removed.unionByName(repeated), "doc_id").unionByName(once)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles; the lowest id of each is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
