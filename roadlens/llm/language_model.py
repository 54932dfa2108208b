"""Scores texts with a Katz backoff word-pair model learnt from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import join_hashes, mix, rows_of, text_pieces, words_of
from roadlens.sources.tables import materialize, read_table

# Counts up to this one are discounted by the Good-Turing estimate. Larger ones are
# reliable and lose a fixed small part, so that every context leaves some probability.
DISCOUNTED = 5
LARGE_COUNT_LOSS = 0.05
# Documents whose distinct grams are looked up together: 2 to this power.
BATCH_BITS = 11
START, END = np.uint64(2), np.uint64(4)
ONE = np.uint64(1)


class Grams(NamedTuple):
    """Tokens of successive texts, each text closed by an end token: its word, the word before it, their pair."""

    words: np.ndarray
    heads: np.ndarray
    pairs: np.ndarray
    rows: np.ndarray


def grams_of(column: pa.Array) -> Grams:
    """Hashes of all words and word pairs (A-Z in lower case); pairs are odd and words are even."""
    found = []
    for texts in text_pieces(column):
        words = words_of(texts, lower=True)
        hashes = np.insert(words.hashes & ~ONE, words.offsets[1:], END)
        rows = np.insert(rows_of(words.offsets), words.offsets[1:], np.arange(len(texts.offsets) - 1))
        heads = np.where(np.append(True, rows[1:] != rows[:-1]), START, np.append(START, hashes[:-1]))
        both = np.stack([heads, hashes], axis=1).ravel()
        found.append(Grams(hashes, heads, join_hashes(both, 2)[::2] | ONE, rows + texts.first_row))
    return Grams(*(np.concatenate(part) for part in zip(*found)))


def distinct_grams(grams: Grams) -> np.ndarray:
    return np.unique(np.concatenate([grams.words, grams.pairs]))


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    return (mix(grams) % np.uint64(parts)).astype(np.int32)


def gram_questions(docs: DataFrame, parts: int) -> DataFrame:
    """For each batch of (batch, id, held_out, text) rows and table part: the distinct grams and how they are used.

    ``uses`` is twice the number of training uses, plus 1 if a held-out text uses the gram.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def asked() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting)
            grams = grams_of(rows["text"].combine_chunks())
            held = rows["held_out"].to_numpy()[grams.rows]
            found = distinct_grams(grams)
            uses = np.zeros(len(found), np.int64)
            for hashes in (grams.words, grams.pairs):
                at = np.searchsorted(found, hashes)
                uses += 2 * np.bincount(at[~held], minlength=len(found))
                uses[at[held]] |= 1
            part = part_of(found, parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
            batch = waiting[0]["batch"][0].as_py()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(parts, dtype=np.int32)),
                    pa.array(np.full(parts, batch)),
                    pa.ListArray.from_arrays(ends, pa.array(found[order].view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(uses[order])),
                ],
                ["part", "batch", "grams", "uses"],
            )

        for rows in batches:
            edges = np.flatnonzero(np.diff(rows["batch"].to_numpy())) + 1
            for start, end in zip(np.append(0, edges), np.append(edges, len(rows))):
                if waiting and start < end and waiting[0]["batch"][0] != rows["batch"][start]:
                    yield asked()
                    waiting = []
                if start < end:
                    waiting.append(rows.slice(start, end - start))
        if waiting:
            yield asked()

    return docs.mapInArrow(ask, "part int, batch bigint, grams array<bigint>, uses array<bigint>")


def gram_table(questions: DataFrame) -> DataFrame:
    """Counts each part of the table and answers every batch in the order in which it asked.

    An answer is four times the gram's training count, plus 2 for one of the batches that
    ask for it, plus 1 if a held-out text uses it. ``totals`` of each part's first row: training tokens,
    distinct training words, then how many pairs occur once, twice and so on.
    """

    def answer(table: pa.Table) -> pa.Table:
        grams = table["grams"].combine_chunks()
        asked = grams.values.to_numpy()
        uses = table["uses"].combine_chunks().values.to_numpy()
        found, first, place = np.unique(asked, return_index=True, return_inverse=True)
        counts = np.zeros(len(found), np.int64)
        np.add.at(counts, place, uses >> 1)
        held = np.zeros(len(found), np.int64)
        held[place[uses & 1 == 1]] = 1
        answers = (4 * counts + held)[place]
        answers[first] += 2
        pairs = found & 1 == 1
        totals = [counts[~pairs].sum(), (counts[~pairs] > 0).sum()]
        totals += np.bincount(np.minimum(counts[pairs], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist()
        return pa.table(
            {
                "part": table["part"],
                "batch": table["batch"],
                "answers": pa.ListArray.from_arrays(grams.offsets, pa.array(answers)),
                "totals": pa.array([totals] + [None] * (len(table) - 1), pa.list_(pa.int64())),
            }
        )

    schema = "part int, batch bigint, answers array<bigint>, totals array<bigint>"
    return questions.groupBy("part").applyInArrow(answer, schema)


def good_turing(times: np.ndarray) -> np.ndarray:
    """The share of each count 1 to ``DISCOUNTED`` that is kept; ``times[r - 1]`` pairs occur r times.

    Katz's estimate, renormalised so that larger counts need no discount. Where a small
    corpus gives no share between 0 and 1, half a count is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (DISCOUNTED + 1) * times[DISCOUNTED] / times[0]
        kept = ((r + 1) * times[1 : DISCOUNTED + 1] / (r * times[:DISCOUNTED]) - rest) / (1 - rest)
    return np.where((kept > 0) & (kept < 1), kept, (r - 0.5) / r)


def backoff_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """Log-probabilities of each row's text under a unigram and a Katz backoff model of all training rows.

    Rows where ``held_out`` is false are the training texts. The table of word and
    pair counts lies in parts by hash; batches of documents ask each part once for
    their distinct grams and get the counts back. A pair seen in training has its
    discounted relative frequency; any other word gets the mass that its context
    left over, times its share among the words not seen there; after an unknown
    context, its unigram probability. Words unknown to training share one class.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, both in log10. Null and empty texts
    consist of their end; an empty table gives an empty result. Equal keys are told apart.
    """
    # Both passes read the same columns of the same files, so they number the rows alike.
    row = F.monotonically_increasing_id()
    docs = docs.select(F.col(key).alias("id"), F.col(held_out).alias("held_out"), F.col(text).alias("text"))
    docs = docs.withColumn("row", row).withColumn("batch", F.shiftright("row", BATCH_BITS))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = materialize(gram_table(gram_questions(docs.select("batch", "held_out", "text"), parts)), "gram_answers")
    sums = [F.sum(F.get("totals", F.lit(i))) for i in range(DISCOUNTED + 3)]
    n_tokens, n_words, *times = (int(x or 0) for x in answers.agg(*sums).first())
    kept = good_turing(np.array(times, float))
    total = n_tokens + n_words + 1

    def discounted(counts: np.ndarray) -> np.ndarray:
        small = kept[np.clip(counts, 1, DISCOUNTED) - 1] * counts
        return np.where(counts > DISCOUNTED, counts - LARGE_COUNT_LOSS, small)

    def score(texts: pa.Table, answered: pa.Table) -> pa.Table:
        grams = grams_of(texts["text"].combine_chunks())
        found = distinct_grams(grams)
        part = part_of(found, parts)
        replies = np.zeros(len(found), np.int64)
        lists = dict(zip(answered["part"].to_pylist(), answered["answers"].combine_chunks()))
        for p, own in lists.items():
            replies[part == p] = own.values.to_numpy()
        at_word, at_pair = np.searchsorted(found, grams.words), np.searchsorted(found, grams.pairs)
        # As many texts start as end.
        at_head = np.searchsorted(found, np.where(grams.heads == START, END, grams.heads))
        words, pairs, heads = replies[at_word] >> 2, replies[at_pair] >> 2, replies[at_head] >> 2
        unigram = (words + 1) / total
        seen, backs_off = pairs > 0, (pairs == 0) & (heads > 0)
        logs = np.log10(np.where(seen, discounted(pairs) / np.maximum(heads, 1), unigram))

        def per_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(grams.rows, values, minlength=len(texts))

        # Each distinct pair counts once towards its context: in the batch that was told so.
        first = np.unique(at_pair, return_index=True)[1]
        first = first[(replies[at_pair[first]] & 2 > 0) & seen[first] & (replies[at_head[first]] & 1 > 0)]
        contexts, place = np.unique(grams.heads[first], return_inverse=True)
        # Sums over no pairs at all would be whole numbers.
        used = np.bincount(place, discounted(pairs[first]) / heads[first], minlength=len(contexts)).astype(float)
        shares = np.bincount(place, unigram[first], minlength=len(contexts)).astype(float)
        order = np.flatnonzero(backs_off)
        ends = np.searchsorted(grams.rows[order], np.arange(len(texts) + 1)).astype(np.int32)
        first_row = np.arange(len(texts)) == 0
        context_ends = np.append(0, np.cumsum(first_row * len(contexts))).astype(np.int32)
        return pa.table(
            {
                "id": texts["id"],
                "row": texts["row"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(per_row(np.ones(len(words))).astype(np.int64)),
                "n_known": pa.array(per_row(words > 0).astype(np.int64)),
                "base_score": pa.array(per_row(np.log10(unigram))),
                "partial": pa.array(per_row(logs)),
                "backs_off": pa.ListArray.from_arrays(ends, pa.array(grams.heads[order].view(np.int64))),
                "contexts": pa.ListArray.from_arrays(context_ends, pa.array(contexts.view(np.int64))),
                "used": pa.ListArray.from_arrays(context_ends, pa.array(used)),
                "shares": pa.ListArray.from_arrays(context_ends, pa.array(shares)),
            }
        )

    kind = docs.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, row bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, partial double, "
        "backs_off array<bigint>, contexts array<bigint>, used array<double>, shares array<double>"
    )
    grouped = docs.select("id", "row", "batch", "held_out", "text").groupBy("batch")
    scored = materialize(grouped.cogroup(answers.drop("totals").groupBy("batch")).applyInArrow(score, schema), "scored")
    weights = (
        scored.select(F.explode(F.arrays_zip("contexts", "used", "shares")).alias("c"))
        .groupBy(F.col("c.contexts").alias("context"))
        .agg(F.log10((1 - F.sum("c.used")) / (1 - F.sum("c.shares"))).alias("weight"))
    )
    backed_off = (
        scored.select("row", F.explode("backs_off").alias("context"))
        .groupBy("row", "context")
        .agg(F.count("*").alias("n"))
        .join(weights, "context")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("weight")).alias("weights"))
    )
    return scored.join(backed_off, "row", "left").select(
        F.col("id").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("partial") + F.coalesce("weights", F.lit(0.0))).alias("score"),
    )


def held_out_texts(key: Column) -> Column:
    """Marks the seventh of the documents that the model does not learn from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both log-probabilities of all documents, learnt from those outside the held-out seventh."""
    docs = read_table(spark, tables_dir, "documents")
    return backoff_scores(docs.select("doc_id", "text", held_out_texts(F.col("doc_id")).alias("held_out")))
