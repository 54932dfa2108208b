"""Groups spelling variants: words of a corpus that differ by one letter from a much more frequent word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import mix
from roadlens.sources.tables import materialize, read_table

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times more frequent a word's form must be.
FORM_RATIO = 10
# One in so many words of a document loses a letter, as if mistyped.
SLIP_EVERY = 31
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
# Vocabulary words whose neighbours one task generates, and letters that it takes at a time.
WORDS_PER_TASK = 20_000
LETTERS_AT_ONCE = 1 << 17
# Words up to this length travel with their neighbours; a longer one would do so too often.
CARRIED_LETTERS = 64

RUNS = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def slipped(key: object, word: str, every: int) -> str:
    """The word as its document has it after mistyping: one in ``every`` loses a letter that its hash picks."""
    if not every:
        return word
    place = crc32(f"{'' if key is None else key}:{word}".encode())
    return word if place % every else word[: place % len(word)] + word[place % len(word) + 1 :]


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", slip_every: int = 0) -> DataFrame:
    """(``word``, ``n``) for all words of at least ``LEAST_LETTERS`` letters that occur ``LEAST_COUNT`` times.

    A word is a run of Latin letters with A-Z in lower case. With ``slip_every``, words are
    mistyped first (see :func:`slipped`). Tasks add up their own words before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for own, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                for run, n in Counter(RUNS.findall(body.as_py() or "")).items():
                    word = slipped(own, run.lower() if run.isascii() else run.translate(_LOWER), slip_every)
                    if len(word) >= LEAST_LETTERS:
                        total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    counts = docs.select(key, text).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def alphabet_size(words: int) -> int:
    """Symbols to reduce letters to, so that reduced words of nine letters outnumber the vocabulary."""
    symbols = 4
    while symbols**9 < words:
        symbols += 1
    return symbols


def reduced_words(vocabulary: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """(``reduced``, ``id``, ``word``, ``own``) of each (id, word) row: its reduced word, with ``neighbours`` also those of that.

    Letters are hashed to a few symbols, and ``reduced`` is a hash of a word of symbols.
    ``own`` marks the word's own reduced word; the other rows are the words of symbols one
    edit away. Of each two neighbours only one generates the other: the longer one by
    leaving a symbol out, or the one with the lower symbol by replacing it. A word's
    neighbours are hashed from running sums, and ``word`` is null for words of more than
    ``CARRIED_LETTERS`` letters, so that the cost grows with a word's length and not with its square.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_of = (mix(np.arange(1, 257, dtype=np.uint64)) % np.uint64(symbols)).astype(np.int64)
        value = mix(np.arange(1, symbols + 1, dtype=np.uint64))

        def reduced_rows(ids: np.ndarray, words: list[str]) -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(word) for word in words])
            ends = np.cumsum(sizes)
            starts, own = ends - sizes, np.repeat(np.arange(len(words)), sizes)
            # All letters lie below U+0100, so this encoding has one byte for each.
            letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
            carried = pa.array([word if len(word) <= CARRIED_LETTERS else None for word in words], pa.string())
            power = np.full(sizes.max(), _ODD)
            power[0] = 1
            power = np.multiply.accumulate(power)[np.arange(len(letters)) - starts[own]]
            marks = symbol_of[letters]
            total = np.append(np.uint64(0), np.cumsum(value[marks] * power, dtype=np.uint64))
            whole = total[ends] - total[starts]

            def rows(reduced: np.ndarray, of: np.ndarray, is_own: bool) -> pa.RecordBatch:
                columns = [pa.array(mix(reduced).view(np.int64)), pa.array(ids[of]), carried.take(pa.array(of)), pa.array(np.full(len(of), is_own))]
                return pa.RecordBatch.from_arrays(columns, ["reduced", "id", "word", "own"])

            yield rows(whole, np.arange(len(words)), True)
            if not neighbours:
                return
            # Leaving out any symbol of a run of equal ones gives the same word.
            last = np.append(marks[1:] != marks[:-1], True)
            last[ends - 1] = True
            at = np.flatnonzero(last)
            before, after = total[at] - total[starts[own[at]]], total[ends[own[at]]] - total[at + 1]
            yield rows(before + after * _INVERSE, own[at], False)
            for higher in range(1, symbols):
                at = np.flatnonzero(marks < higher)
                yield rows(whole[own[at]] + (value[higher] - value[marks[at]]) * power[at], own[at], False)

        for batch in batches:
            ids, words = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            piece = np.cumsum([len(word) for word in words]) // LETTERS_AT_ONCE
            for start in np.flatnonzero(np.append(True, piece[1:] != piece[:-1])) if words else ():
                end = np.searchsorted(piece, piece[start], "right")
                yield from reduced_rows(ids[start:end], words[start:end])

    return vocabulary.select("id", "word").mapInArrow(reduce, "reduced bigint, id bigint, word string, own boolean")


def near_words(vocabulary: DataFrame, count: int) -> DataFrame:
    """Both directions (``id``, ``near_id``, ``near``, ``near_n``) of each two words one letter apart.

    ``vocabulary`` has ``count`` rows (id, word, n), one per word. Words whose reduced words
    are equal or neighbours meet, and are compared there unless one is too long to be carried
    along; in the end the full words of every pair are.
    """
    tasks = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // WORDS_PER_TASK)
    symbols = alphabet_size(count)
    own = reduced_words(vocabulary, symbols, neighbours=False)
    own = own.select("reduced", F.col("id").alias("b"), F.col("word").alias("b_word"))
    met = (
        reduced_words(vocabulary.repartition(tasks, "id"), symbols, neighbours=True)
        .join(own, "reduced")
        # Words of equal reduced word meet twice.
        .where(~F.col("own") | (F.col("id") < F.col("b")))
        .where(F.coalesce(F.levenshtein("word", "b_word", 1) == 1, F.lit(True)))
        .select(F.col("id").alias("a"), "b")
    )

    def side(name: str) -> DataFrame:
        return vocabulary.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    near = met.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("a_word", "b_word", 1) == 1)
    near = materialize(near, "near_words")
    columns = ("id", "near_id", "near", "near_n")
    return near.select("a", "b", "b_word", "b_n").toDF(*columns).unionByName(near.select("b", "a", "a_word", "a_n").toDF(*columns))


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """(``id``, ``root``) of each (id, form_id, form) row: where following forms from word to word ends.

    Every form is ``FORM_RATIO`` times as frequent as its word, so a word that occurs ``most``
    times bounds the way. Each round doubles the steps taken.
    """
    roots = forms.select("id", F.col("form_id").alias("root_id"), F.col("form").alias("root"))
    steps = 1
    while LEAST_COUNT * FORM_RATIO ** (steps + 1) <= most:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("root").alias("next"))
        roots = materialize(
            roots.join(further, "root_id", "left").select(
                "id", F.coalesce("next_id", "root_id").alias("root_id"), F.coalesce("next", "root").alias("root")
            ),
            "roots",
        )
        steps *= 2
    return roots.select("id", "root")


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text", slip_every: int = 0) -> DataFrame:
    """Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of :func:`word_counts`.

    Two words are near if one inserted, deleted or replaced letter parts them. ``form`` is
    the near word with the largest count ``form_n`` (ties: the first in code-point order),
    if that is at least ``FORM_RATIO`` times the word's own ``n``, else null. ``root`` is where
    forms lead from word to word, and the word itself if it has none.

    Null and empty texts have no words; repeated rows count again; a word of any length
    takes part; an empty table gives an empty result.
    """
    counted = word_counts(docs, key, text, slip_every)
    vocabulary = materialize(counted.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    count, most = vocabulary.agg(F.count("*"), F.max("n")).first()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_id"))
    near = near_words(vocabulary, count).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    named = materialize(
        vocabulary.join(near, "id", "left").select(
            "id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, F.col("best.near_id")).alias("form_id"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = last_forms(named.where("form_id is not null"), most or 0)
    return named.join(roots, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which are mistyped on purpose."""
    return spelling_variants(read_table(spark, tables_dir, "documents"), slip_every=SLIP_EVERY)
