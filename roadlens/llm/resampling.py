"""Draws the documents that resemble a target text most, by importance weights and an exact distributed ranking."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.sources.tables import materialize, read_table

# Hash buckets of words and word pairs.
BUCKETS = 10_000
# Words that a document needs to take part in the draw, and the share of such documents that is drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Regular samples that each sorted run sends to the driver: this many to twice as many.
RUN_SAMPLES = 128
# Rows of a segment that one task merges.
SEGMENT_ROWS = 500_000

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every word and of every pair of successive words.

    Words are runs of digits, letters and other signs outside ASCII, with A-Z in lower case.
    """
    words = WORDS.findall(text.encode().lower())
    single = list(map(crc32, words))
    # A checksum can be continued, so a pair costs no more than its second word.
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return len(words), np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of a one-column text table fall into each bucket; tasks add up arrays of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py() or "")[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    sums = texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums.bucket] = sums.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed probabilities in target and corpus, rounded down."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(key: object, seed: int) -> int:
    """Noise that turns taking the highest scores into a draw by weight; the key and the seed alone fix it."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def scored_documents(docs: DataFrame, gains: np.ndarray, key: str, text: str, seed: int) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``) of each row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words, buckets = feature_buckets(body.as_py() or "")
                weight = int(gains[buckets].sum()) // max(len(buckets), 1)
                rows.append((n_words, len(buckets), weight, weight + gumbel_noise(own, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint"
    return docs.select(key, text).mapInArrow(score, schema)


def _sort_key(score: int, key: object, place: int) -> tuple:
    return -score, key is None, key, place


def segment_splitters(rows: DataFrame, segments: int) -> list[tuple]:
    """Sort keys that part (score, doc_id, place) rows into about equal segments.

    Every partition is sorted by itself and sends regular samples: places at equal
    distances in its sorted run. So their number depends on the partitions, not on the
    rows, and no segment can grow much beyond its share, however the scores lie.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, distance, seen = None, 1, 0
        for batch in batches:
            new = pa.Table.from_batches([batch.take(pa.array(np.arange(-seen % distance, len(batch), distance)))])
            kept = new if kept is None else pa.concat_tables([kept, new])
            seen += len(batch)
            while len(kept) > 2 * RUN_SAMPLES:
                kept, distance = kept.take(pa.array(np.arange(0, len(kept), 2))), 2 * distance
        if kept is not None:
            stands_for = pa.array(np.full(len(kept), distance))
            yield from kept.append_column("stands_for", stands_for).combine_chunks().to_batches()

    in_runs = rows.sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id"), "place")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = in_runs.mapInArrow(sample, f"score bigint, doc_id {kind}, place bigint, stands_for bigint").collect()
    samples = sorted((_sort_key(r.score, r.doc_id, r.place), r.stands_for) for r in found)
    before = np.cumsum([n for _, n in samples])
    at = np.searchsorted(before, before[-1] * np.arange(1, segments) / segments) if samples else []
    return [samples[i][0] for i in sorted(set(at))]


def ranked(rows: DataFrame, count: int, most: int) -> DataFrame:
    """Adds ``rank`` (1 for the highest score, ties to the lower id) to ``count`` rows; null beyond ``most``.

    Parallel sorting by regular sampling: splitters from the sorted runs assign each row
    to a segment, each segment is merged by itself, and the number of rows in the
    segments before it turns places inside a segment into exact ranks. Segments that
    lie beyond ``most`` are not sorted. ``place`` must tell all rows apart.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(count / SEGMENT_ROWS))
    splitters = segment_splitters(rows.select("score", "doc_id", "place"), parts)

    @F.arrow_udf("int")
    def segment(scores: pa.Array, keys: pa.Array, places: pa.Array) -> pa.Array:
        sort_keys = map(_sort_key, scores.to_pylist(), keys.to_pylist(), places.to_pylist())
        return pa.array([bisect_left(splitters, key) for key in sort_keys], pa.int32())

    rows = materialize(rows.withColumn("segment", segment("score", "doc_id", "place")), "segments")
    earlier = W.orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    sizes = rows.groupBy("segment").agg(F.count("*").alias("n"))
    starts = sizes.select("segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rows = rows.join(F.broadcast(starts), "segment")
    inside = W.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "place")
    merged = rows.where(F.col("start") < most).withColumn("rank", F.col("start") + F.row_number().over(inside))
    merged = merged.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return merged.unionByName(rows.where(F.col("start") >= most), allowMissingColumns=True).drop("segment", "start")


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draws ``percent`` of the documents, those likelier in the target's distribution more often.

    A document's ``weight`` is the mean gain of its words and word pairs: the log ratio of
    how often their hash buckets occur in ``target`` and in ``docs``, in thousandths. Its
    ``score`` adds noise that depends on its id, so that the highest scores are a draw
    without replacement by weight. Only documents of at least ``least_words`` words take part.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest
    score drawn; null for documents that are not drawn) of each row. Null and empty texts have
    no features and weight 0. Equal scores rank by id; repeated rows take successive ranks. An
    empty target has the same small probability in every bucket; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs.select(text)), bucket_counts(target.select(text)))
    scored = scored_documents(docs, gains, key, text, seed).withColumn("place", F.monotonically_increasing_id())
    scored = materialize(scored, "scored_documents")
    enters = F.col("n_words") >= least_words
    count = scored.where(enters).count()
    drawn = ranked(scored.where(enters), count, percent * count // 100)
    every = drawn.unionByName(scored.where(~enters), allowMissingColumns=True)
    return every.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of all documents in a draw towards the benchmark's texts."""
    return importance_draw(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
