"""Scores the quality of texts by a ranking learnt from preference pairs."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import Texts, Words, distinct_counts, rows_of, text_pieces, words_of
from roadlens.llm.filters import HashFilter
from roadlens.llm.rules import text_counts
from roadlens.operators.numbering import numbered
from roadlens.sources.tables import materialize, read_table

# Labelled documents whose pairs one task looks at together. Every labelled document is in one such block.
BLOCK_DOCUMENTS = 20_000
# Preference pairs per document of the rarer label.
PAIRS = 32
# Score at the threshold between bad and good documents.
LEAST_SCORE = 0.3
RIDGE = 1e-3
FEATURES = 11


class Ranking(NamedTuple):
    """Strength of a text: ``weights`` times its scaled features; ``threshold`` parts bad from good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float


def text_features(texts: Texts, words: Words) -> np.ndarray:
    """One row of style features per text: its length, and shares of words, lines and bytes."""
    counts, data = text_counts(texts, words), texts.data

    def share(marks: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(marks, dtype=np.int64))
        return (total[texts.offsets[1:]] - total[texts.offsets[:-1]]) / np.maximum(np.diff(texts.offsets), 1)

    n_words = np.maximum(counts["n_words"], 1)
    after = np.append(data[1:], 0)
    letter = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / n_words,
            counts["n_repeat_words"] / n_words,
            distinct_counts(words.hashes, rows_of(words.offsets), len(n_words)) / n_words,
            np.log1p(counts["n_dup_lines"]),
            share((data >= 65) & (data <= 90)),
            share((data >= 48) & (data <= 57)),
            share(np.isin(data, np.frombuffer(b".,;:'?-", np.uint8))),
            share(np.isin(data, np.frombuffer(b"#*$%&|<>!=_~^@{}[]\\/", np.uint8))),
            share(data >= 0x80),
            share((data == after) & ~letter),
        ],
        axis=1,
    )


def pair_sums(scaled: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the pairs' log-likelihood at ``weights``, and the number of pairs, in one row.

    Every text of the rarer label meets ``PAIRS`` texts of the other, spread evenly.
    """
    wins, losses = np.flatnonzero(good), np.flatnonzero(~good)
    columns = scaled.shape[1]
    if not len(wins) or not len(losses):
        return np.zeros(columns + columns * columns + 1)
    meetings = np.arange(min(len(wins), len(losses)) * PAIRS)
    rare, common = sorted((wins, losses), key=len)
    a, b = rare[meetings % len(rare)], common[meetings * 7919 % len(common)]
    gap = scaled[a] - scaled[b] if rare is wins else scaled[b] - scaled[a]
    doubt = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
    curve = (gap * (doubt * (1 - doubt))[:, None]).T @ gap
    return np.concatenate([gap.T @ doubt, curve.ravel(), [len(gap)]])


def best_weights(columns: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Weights of a Bradley-Terry model: a good text beats a bad one with the logistic of their difference in strength.

    The logistic loss on feature differences has one minimum, found by Newton steps.
    ``sums`` gives the :func:`pair_sums` of all pairs.
    """
    weights = np.zeros(columns)
    for _ in range(25):
        found = sums(weights)
        pairs = max(found[-1], 1)
        slope = found[:columns] / pairs - RIDGE * weights
        curve = found[columns:-1].reshape(columns, columns) / pairs + RIDGE * np.eye(columns)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _unranked(columns: int) -> Ranking:
    """With one label only there is nothing to rank, and every text has the same strength."""
    return Ranking(np.zeros(columns), np.ones(columns), np.zeros(columns), -1.0)


def _spread(mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """The deviation of each feature, or 1 where it is only rounding noise of a constant."""
    return np.where(deviation > 1e-9 * np.abs(mean), deviation, 1.0)


def fit_ranking(features: np.ndarray, good: np.ndarray) -> Ranking:
    """Fits the ranking on one block of texts.

    The threshold is the quantile of all strengths at the share of bad texts.
    """
    bad = np.count_nonzero(~good)
    if bad in (0, len(good)):
        return _unranked(features.shape[1])
    mean, scale = features.mean(0), _spread(features.mean(0), features.std(0))
    scaled = (features - mean) / scale
    weights = best_weights(features.shape[1], lambda w: pair_sums(scaled, good, w))
    return Ranking(mean, scale, weights, float(np.quantile(scaled @ weights, (bad - 0.5) / (len(good) - 1))))


def fit_ranking_in_blocks(rows: DataFrame, count: int) -> Ranking:
    """Fits the same ranking on any number of texts (``labelled_key, good, features``), which must be stored.

    Texts meet inside blocks of about ``BLOCK_DOCUMENTS``, dealt by a hash of their key. Each
    Newton step adds up the sums of all blocks; the threshold comes from the exact order of all strengths.
    """
    each = [F.get("features", F.lit(i)) for i in range(FEATURES)]
    totals = rows.agg(F.count_if(~F.col("good")), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    bad, mean = totals[0], np.array(totals[1 : FEATURES + 1])
    if bad in (0, count):
        return _unranked(FEATURES)
    scale = _spread(mean, np.array(totals[FEATURES + 1 :]))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("labelled_key", kind="stable")
        scaled = (np.stack(block.features.to_numpy()) - mean) / scale
        return pd.DataFrame({"scaled": [scaled.tobytes()], "good": [block.good.to_numpy(bool).tobytes()]})

    block = F.pmod(F.xxhash64("labelled_key"), F.lit(math.ceil(count / BLOCK_DOCUMENTS)))
    blocks = materialize(rows.groupBy(block).applyInPandas(pack, "scaled binary, good binary"), "ranking_blocks")

    def sums(weights: np.ndarray) -> np.ndarray:
        @F.arrow_udf("array<double>")
        def of_block(scaled: pa.Array, good: pa.Array) -> pa.Array:
            pairs = zip(scaled.to_pylist(), good.to_pylist())
            found = [pair_sums(np.frombuffer(x).reshape(-1, FEATURES), np.frombuffer(g, bool), weights) for x, g in pairs]
            return pa.array(found, pa.list_(pa.float64()))

        return np.sum([r[0] for r in blocks.select(of_block("scaled", "good")).collect()], axis=0)

    weights = best_weights(FEATURES, sums)
    strength = sum(((x - float(m)) / float(d) * float(w) for x, m, d, w in zip(each, mean, scale, weights)), F.lit(0.0))
    strengths = materialize(rows.select(strength.alias("strength"), F.monotonically_increasing_id().alias("row")), "strengths")
    ordered = numbered(strengths, [F.col("strength"), F.col("row")], "place")
    # The worst good place and the best bad one, if labels and strengths agreed.
    border = ordered.where(F.col("place").isin(bad, bad + 1)).agg(F.avg("strength")).first()[0]
    return Ranking(mean, scale, weights, float(border))


def _by_piece(column: pa.Array) -> np.ndarray:
    parts = [text_features(texts, words_of(texts)) for texts in text_pieces(column)]
    return np.concatenate(parts) if parts else np.zeros((0, FEATURES))


def learn_ranking(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Ranking:
    """Fits the ranking on all texts labelled ``good`` or not.

    Texts are not moved: those that pass a filter of the labelled keys are turned into their
    few features where they lie, and these meet their labels. Null labels are left out, and a
    repeated document or label counts again. Without labelled texts every text
    gets the same score. Columns of ``docs`` other than key and text may have any name.
    """
    kind = docs.schema[key].dataType
    known = labels.select(F.col(key).cast(kind).alias("labelled_key"), "good").dropna()

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(_by_piece(column)), pa.list_(pa.float64()))

    own = docs.select(F.col(key).alias("own_key"), F.col(text).alias("own_text"))
    own = own.where(HashFilter(known.select(F.xxhash64("labelled_key"))).column(F.xxhash64("own_key")))
    rows = own.select("own_key", features(F.col("own_text")).alias("features"))
    rows = rows.join(known, F.col("own_key") == F.col("labelled_key")).select("labelled_key", "good", "features")
    rows = materialize(rows, "labelled_features")
    count = rows.count()
    if count > BLOCK_DOCUMENTS:
        return fit_ranking_in_blocks(rows, count)
    found = rows.toPandas().sort_values("labelled_key", kind="stable")
    table = np.array(found.features.tolist(), float).reshape(count, FEATURES)
    return fit_ranking(table, found.good.to_numpy(bool))


def quality_score(text: Column, ranking: Ranking) -> Column:
    """Probability that the text beats one at the threshold that wins 7 of 10 meetings; null counts as empty.

    So a text scores at least ``LEAST_SCORE`` exactly if its strength reaches the threshold.
    """
    offset = np.log(LEAST_SCORE / (1 - LEAST_SCORE))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        strength = (_by_piece(column) - ranking.mean) / ranking.scale @ ranking.weights
        return pa.array(1 / (1 + np.exp(-np.clip(strength - ranking.threshold + offset, -500, 500))))

    return score(text)


def held_out(key: Column) -> Column:
    """Marks the fifth of the documents that no model learns from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """The ranking learnt from the quality labels of documents outside the held-out fifth."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", (F.col("quality") == 1).alias("good"))
    return learn_ranking(docs, known)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the ranking learnt from the labels does not reject."""
    return docs.where(quality_score(F.col("text"), quality_ranking(docs, labels)) >= LEAST_SCORE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    ranking = quality_ranking(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), ranking).alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= LEAST_SCORE, 1).otherwise(0))
