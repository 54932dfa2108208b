"""Finds benchmark questions in documents, also with other numbers, names and units filled in."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import Texts, Words, join_hashes, row_keys, rows_of, text_pieces, words_of
from roadlens.llm.filters import without_keys
from roadlens.sources.tables import materialize, read_table

WINDOW_WORDS = 5
SIMILAR_PERCENT = 80
# Words of an item in a row that give it away when a document repeats them with the item's own values.
PASSAGE_WORDS = 13
# Benchmark windows up to this number go to every task as a filter; beyond it, all document windows are joined.
FILTER_WINDOWS = 1_000_000
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs kb mb gb "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms ton tons pound pounds ounce ounces liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "percent cent cents dollar dollars euro euros degree degrees mph kmh"
).split()
NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))


class Templates(NamedTuple):
    """Per word: its hash, or that of its placeholder; and the hash of the value a placeholder stands for (else 0).

    ``names`` marks the names.
    """

    hashes: np.ndarray
    values: np.ndarray
    names: np.ndarray

    def with_names(self) -> Templates:
        """The same with names as plain words, as they read where capitals are lost."""
        hashes = np.where(self.names, self.values, self.hashes)
        return Templates(hashes, np.where(self.names, np.uint64(0), self.values), self.names)


def _cores(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word without the punctuation around it; a word of punctuation alone stays whole."""
    data = texts.data
    lower = data | 0x20
    solid = ((data >= 48) & (data <= 57)) | ((lower >= 97) & (lower <= 122)) | (data >= 0x80)
    places = np.flatnonzero(solid)
    if not len(places):
        return words.starts, words.ends
    first = np.searchsorted(places, words.starts)
    last = np.searchsorted(places, words.ends)
    starts = np.where(last > first, places[np.minimum(first, len(places) - 1)], words.starts)
    ends = np.where(last > first, places[np.maximum(last, 1) - 1] + 1, words.ends)
    return starts, ends


def templates(texts: Texts, words: Words) -> Templates:
    """Replaces numbers, names and units by placeholders of their type.

    Numbers start and end in a digit and hold no letters; a unit is a unit word right
    after a number, or letters stuck to one. A name is a capitalised word inside a
    sentence. All other words count in lower case and without punctuation around them.
    """
    data = np.append(texts.data, np.uint8(0x20))
    starts, ends = _cores(texts, words)
    core = words_of(Texts(0, *_compact(texts, starts, ends)), lower=True).hashes | np.uint64(1)
    letters = np.append(0, np.cumsum((data | 0x20) >= 97, dtype=np.int64))
    has_letters = letters[ends] > letters[starts]
    digit = (data >= 48) & (data <= 57)
    number = digit[starts] & ~has_letters
    measured = digit[starts] & has_letters
    row_start = np.zeros(len(starts) + 1, bool)
    row_start[words.offsets] = True
    row_start = row_start[: len(starts)]
    unit = np.isin(core, _unit_hashes()) & np.append(False, number[:-1])[: len(core)] & ~row_start
    closing = np.isin(data[np.append(0, words.ends[:-1] - 1)[: len(core)]], np.frombuffer(b".!?:", np.uint8))
    accented = (data[starts] == 0xC3) & (data[np.minimum(starts + 1, len(data) - 1)] < 0x9F)
    capital = ((data[starts] >= 65) & (data[starts] <= 90)) | accented
    after_first = starts + 1 + accented
    follows = (data[np.minimum(after_first, len(data) - 1)] >= 97) & (after_first < ends)
    name = capital & follows & ~closing & ~row_start
    hashes, values = core.copy(), np.zeros(len(core), np.uint64)
    for marks, kind in ((number | measured, NUMBER), (name, NAME), (unit, UNIT)):
        hashes[marks] = kind
        values[marks] = core[marks]
    return Templates(hashes, values, hashes == NAME)


def _compact(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every byte outside the given spans blanked."""
    change = np.zeros(len(texts.data) + 1, np.int64)
    change[starts] += 1
    np.add.at(change, ends, -1)
    return np.where(np.cumsum(change)[:-1] > 0, texts.data, np.uint8(0x20)), texts.offsets


def _unit_hashes() -> np.ndarray:
    (texts,) = text_pieces(pa.array([" ".join(UNITS)]))
    return words_of(texts, lower=True).hashes | np.uint64(1)


def template_windows(docs: DataFrame, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(``id``, ``window``, ``start``, ``values``): every window of ``size`` template words of (id, text) rows.

    ``start`` counts the words before the window, and ``values`` holds what each of its
    placeholders stands for, 0 for plain words. A window with names comes a second time
    with the names as plain words, so that it also meets text in lower case.
    Windows of placeholders alone say nothing and are left out. A text shorter than a
    window is one window. With ``wanted``, a sorted array, only windows in it are returned.
    """
    share = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column(1)):
                words = words_of(texts)
                own = rows_of(words.offsets)
                n_words = np.diff(words.offsets)
                short = np.flatnonzero((n_words > 0) & (n_words < size))
                named = templates(texts, words)
                for words_as, needed in ((named, None), (named.with_names(), named.names)):
                    windows = join_hashes(words_as.hashes, size)
                    plain = np.append(0, np.cumsum(words_as.values == 0))
                    starts = np.arange(len(windows))
                    use = (own[: len(windows)] == own[size - 1 :][: len(windows)]) & (plain[size:][: len(windows)] > plain[: len(windows)])
                    if needed is not None:
                        count = np.append(0, np.cumsum(needed))
                        use &= count[size:][: len(windows)] > count[: len(windows)]
                    starts, windows = starts[use], windows[use]
                    lengths = np.full(len(starts), size)
                    if len(short):
                        whole = [join_hashes(words_as.hashes[words.offsets[r] : words.offsets[r + 1]], int(n_words[r]))[0] for r in short]
                        windows = np.append(windows, row_keys(np.array(whole, np.uint64), n_words[short]))
                        starts, lengths = np.append(starts, words.offsets[short]), np.append(lengths, n_words[short])
                    if share is not None and len(share.value):
                        at = np.minimum(np.searchsorted(share.value, windows), len(share.value) - 1)
                        use = share.value[at] == windows
                        starts, windows, lengths = starts[use], windows[use], lengths[use]
                    ends = np.append(0, np.cumsum(lengths))
                    inside = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths) + np.repeat(starts, lengths)
                    values = pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(words_as.values[inside.astype(np.int64)].view(np.int64))
                    )
                    rows = own[starts]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows + texts.first_row, pa.int64())),
                            pa.array(windows.view(np.int64)),
                            pa.array((starts - words.offsets[rows]).astype(np.int32)),
                            values,
                        ],
                        ["id", "window", "start", "values"],
                    )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, window bigint, start int, values array<bigint>")


def _covered_words(starts: Column, size: int) -> Column:
    """Number of words in the windows that start at the given places."""
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (size - 1))))))


def _longest_run(starts: Column) -> Column:
    """Length of the longest row of successive numbers."""
    before = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("most"))

    def step(state: Column, start: Column) -> Column:
        run = F.when(start == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(start.alias("last"), run.alias("run"), F.greatest(state["most"], run).alias("most"))

    return F.aggregate(F.array_sort(starts), before, step, lambda state: state["most"])


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    size: int = WINDOW_WORDS,
    percent: int = SIMILAR_PERCENT,
    passage: int = PASSAGE_WORDS,
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    An item is found if template windows that the document shares hold at least
    ``percent`` of its words, or ``passage`` of its words in a row with the item's own
    values. Its placeholders must also be filled consistently: at least ``percent`` of
    them must hold the value that their item value mostly turns into there. So a question
    asked again with other numbers or names, with a word changed, in lower case or in
    part is found, and unrelated text of the same form is not. ``verbatim`` tells whether
    all values are the item's own.

    Returns ``doc_id``, ``item_id``, ``shared_windows``, ``item_windows``, ``n_values``,
    ``consistent_values`` and ``verbatim``. Items or documents without words match
    nothing; repeated rows count once; empty tables give an empty result.
    """
    items = items.select(F.col(item_key).alias("id"), F.col(text).alias("text")).dropna(subset=["id"])
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = materialize(template_windows(items, size).distinct(), "item_windows")
    distinct = known.select("window").distinct()
    wanted = None
    if distinct.count() <= FILTER_WINDOWS:
        wanted = np.sort(distinct.toPandas().window.to_numpy(np.int64).view(np.uint64))
    sizes = known.groupBy("id").agg(F.collect_set("start").alias("item_starts"))
    met = (
        template_windows(docs, size, wanted)
        .select("id", "window", F.col("values").alias("doc_values"))
        .distinct()
        .join(known.select(F.col("id").alias("item"), "window", "start", "values"), "window")
    )
    met = materialize(met, "shared_windows")
    enough = (
        met.groupBy("id", "item")
        .agg(
            F.collect_set("start").alias("starts"),
            F.collect_set(F.when(F.col("values") == F.col("doc_values"), F.col("start"))).alias("own_starts"),
        )
        .join(sizes.withColumnRenamed("id", "item"), "item")
        .where(
            (100 * _covered_words(F.col("starts"), size) >= percent * _covered_words(F.col("item_starts"), size))
            | (_longest_run(F.col("own_starts")) > passage - size)
        )
        .select(
            "id",
            "item",
            F.size("starts").cast("long").alias("shared_windows"),
            F.size("item_starts").cast("long").alias("item_windows"),
        )
    )
    filled = (
        met.join(enough.select("id", "item"), ["id", "item"])
        .select("id", "item", F.explode(F.arrays_zip("values", "doc_values")).alias("slot"))
        .where("slot.values != 0")
        .groupBy("id", "item", "slot.values", "slot.doc_values")
        .agg(F.count("*").alias("n"))
        .groupBy("id", "item", "values")
        .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("doc_values", "n").alias("becomes"))
        .groupBy("id", "item")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum("most").alias("consistent_values"),
            F.bool_and(F.col("becomes") == F.col("values")).alias("verbatim"),
        )
    )
    return (
        enough.join(filled, ["id", "item"], "left")
        .fillna(0, ["n_values", "consistent_values"])
        .where(100 * F.col("consistent_values") >= percent * F.col("n_values"))
        .select(
            F.col("id").alias("doc_id"),
            F.col("item").alias("item_id"),
            "shared_windows",
            "item_windows",
            "n_values",
            "consistent_values",
            F.coalesce("verbatim", F.lit(True)).alias("verbatim"),
        )
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = materialize(contaminated(docs, items).select("doc_id").distinct(), "leaks")
    return without_keys(docs, leaks, "doc_id")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
