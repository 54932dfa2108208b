"""Keeps documents that read like trusted text, by counts and by a hashed n-gram likelihood ratio."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import (
    Texts,
    Words,
    distinct_counts,
    join_hashes,
    line_hashes,
    row_keys,
    rows_of,
    text_pieces,
    words_of,
)
from roadlens.llm.filters import HashFilter, without_keys
from roadlens.sources.tables import materialize, read_table

GRAM_BYTES = 4
GRAM_BUCKETS = 1 << 16
# Counts that the trusted distribution borrows from the corpus, so that few trusted texts say little.
BORROWED_GRAMS = 4096
# Mean log-likelihood ratio per n-gram below which a text reads unlike trusted text.
LEAST_RATIO = -0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _within(offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Marked items per row."""
    total = np.append(0, np.cumsum(marks, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks values that occur at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), bool)
    marks[order] = np.append(same, False) | np.append(False, same)
    return marks


def text_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each row."""
    data, rows = texts.data, len(texts.offsets) - 1
    spaces = np.isin(data, np.array([0x20, *range(0x09, 0x0E)], np.uint8))
    own = rows_of(words.offsets)
    windows = join_hashes(words.hashes, 3)
    inside = own[: len(windows)] == own[2:] if len(windows) else np.zeros(0, bool)
    again = np.zeros(len(windows), bool)
    again[inside] = repeated(row_keys(windows[inside], own[: len(windows)][inside]))
    covered = np.zeros(len(words.hashes), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    lines, line_rows = line_hashes(texts, words)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": _within(texts.offsets, ~spaces & (data & 0xC0 != 0x80)),
        "n_symbols": _within(texts.offsets, np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line_rows, minlength=rows) - distinct_counts(lines, line_rows, rows),
        "n_repeat_words": _within(words.offsets, covered),
    }


def gram_buckets(texts: Texts) -> np.ndarray:
    """Hash bucket of the n-gram starting at each byte; n-grams run over row ends and are left out there."""
    grams = np.zeros(max(0, len(texts.data) - GRAM_BYTES + 1), np.uint32)
    for i in range(GRAM_BYTES):
        grams |= texts.data[i : i + len(grams)].astype(np.uint32) << np.uint32(8 * i)
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BUCKETS.bit_length() + 1)


def _gram_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's n-grams start and end among all."""
    return texts.offsets[:-1], np.maximum(texts.offsets[1:] - GRAM_BYTES + 1, texts.offsets[:-1])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of a one-column text table fall into each bucket.

    Each task counts into an array of fixed size, and only their sums, one row per bucket, are collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAM_BUCKETS, np.int64)
        for batch in batches:
            for piece in text_pieces(batch.column(0)):
                grams = gram_buckets(piece)
                starts, ends = _gram_ends(piece)
                some = ends > starts
                inside = np.zeros(len(piece.data) + 1, np.int64)
                np.add.at(inside, starts[some], 1)
                np.add.at(inside, ends[some], -1)
                total += np.bincount(grams[np.cumsum(inside)[: len(grams)] > 0], minlength=GRAM_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    sums = texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(GRAM_BUCKETS)
    counts[sums.bucket] = sums.n
    return counts


def gram_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability in trusted texts and in all texts.

    Every document whose key is in ``trusted`` counts as trusted. A filter of fixed size picks
    them out where they lie, and a join of keys alone tells which others it let through, so
    that hardly any text is moved however many documents are trusted.
    """
    keys = trusted.select(F.col(key).cast(docs.schema[key].dataType).alias("trusted_key")).dropna().distinct()
    likely = HashFilter(keys.select(F.xxhash64("trusted_key")))
    own = docs.select(F.col(key).alias("own_key"), F.col(text).alias("own_text")).where("own_key is not null")
    passed = own.where(likely.column(F.xxhash64("own_key")))
    wrongly = passed.select("own_key").join(keys, F.col("own_key") == F.col("trusted_key"), "left_anti")
    chosen_docs = without_keys(passed, materialize(wrongly, "wrongly_passed"), "own_key")
    total, chosen = gram_counts(docs.select(text)), gram_counts(chosen_docs.select("own_text"))
    share = np.maximum(total, 1) / np.maximum(total, 1).sum()
    return np.log((chosen + BORROWED_GRAMS * share) / (chosen.sum() + BORROWED_GRAMS)) - np.log(share)


def judge_texts(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns ``doc_id``, the counts of ``COUNTS``, ``ratio``, ``base_failed`` and ``kept`` for each row.

    ``ratio`` is the mean, over a text's byte n-grams, of how much likelier each is in
    trusted text than in the whole corpus. A text fails at once if it is short or mostly
    repeats itself; the others are kept if their ratio reaches ``LEAST_RATIO``. Null and
    empty texts have zero counts and fail. Without trusted documents every ratio is 0.
    Repeated rows are judged each and count again; an empty table gives an empty result.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(gram_ratios(docs, trusted, key, text))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column(1)):
                words = words_of(texts)
                counts = text_counts(texts, words)
                total = np.zeros(len(texts.data) + 2)
                grams = gram_buckets(texts)
                np.cumsum(ratios.value[grams], out=total[1 : len(grams) + 1])
                starts, ends = _gram_ends(texts)
                ratio = (total[ends] - total[starts]) / np.maximum(ends - starts, 1)
                keys = batch.column(0).slice(texts.first_row, len(starts))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(ratio)],
                    ["doc_id", *COUNTS, "ratio"],
                )

    kind = docs.schema[key].dataType.simpleString()
    judged = docs.select(key, text).mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, ratio double"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= LEAST_RATIO))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for all documents, with documents labelled good as the trusted text."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return judge_texts(read_table(spark, tables_dir, "documents"), trusted)
