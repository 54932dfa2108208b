"""Finds personal data in texts: by exact patterns, and in other spellings by a learnt character tagger."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.llm.tagger import PADDING, Weights, best_tags, fit_tagger, sign_codes, span_tags, tag_spans
from roadlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

MAILBOX_SIGNS = string.ascii_letters + string.digits + "._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A mailbox, "at" and a host, with or without blanks and brackets around "at" and "dot".
SPELLED_EMAIL = re.compile(
    r"[\w.%+-]+(?:\s?[(\[](?:at|@)[)\]]\s?|\s?@\s?|\sat\s)[\w-]+(?:(?:\.|\s?[(\[](?:dot|\.)[)\]]\s?|\sdot\s)[\w-]+)+",
    re.IGNORECASE,
)
# Runs are taken whole, so these patterns look at no character more than a few times.
NUMBERS = (
    (IP, re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")),
    (CARD, re.compile(r"[0-9](?:[\x20-]?[0-9])+")),
    (PHONE, re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
)
CARD_DIGITS, PHONE_DIGITS = range(16, 20), range(8, 16)

# The tagger reads windows of this many characters, each half overlapping the next.
WINDOW = 96
# No personal data of these kinds lacks all of these signs, so windows without them are not read.
HINTS = re.compile(r"[0-9@]|[(\[]at[)\]]|\bdot\b", re.IGNORECASE)
WINDOWS_AT_ONCE = 512
# Windows of each kind, and of none, that the tagger learns from: those of the lowest hash.
TRAINING_WINDOWS = 400
TRAINING_ROUNDS = 400
SEED = 5

FOUND = "array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>"

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it, as on payment cards."""
    doubled = (int(c) * 2 for c in digits[-2::-2])
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(MAILBOX_SIGNS))
        host = MAIL_HOST.match(text, at + 1)
        if start < at and host:
            yield EMAIL, start, (end := host.end())
        at = text.find("@", max(end, at + 1))


def shaped_spans(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping matches of each kind, by kind and place, that have as many digits as the kind needs."""
    yield from email_spans(text)
    for kind, pattern in NUMBERS:
        for match in pattern.finditer(text):
            count = len(_digits(match.group())) if kind != IP else 0
            if kind == IP or count in (CARD_DIGITS if kind == CARD else PHONE_DIGITS):
                yield kind, *match.span()


def is_valid(kind: int, text: str) -> bool:
    """Checks what a shape cannot show: an address's range and a card's check digit."""
    if kind == IP:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    return kind != CARD or passes_luhn(_digits(text))


def plain_spans(text: str) -> list[Span]:
    """Personal data in its usual spelling."""
    return [span for span in shaped_spans(text) if is_valid(span[0], text[span[1] : span[2]])]


# ----------------------------------------------------------------- the learnt tagger


def respelled(kind: int, text: str, draw: np.random.Generator) -> str:
    """The same kind of data as people write it to hide it or out of habit."""
    if kind == EMAIL:
        at, dot = ((" at ", " dot "), (" [at] ", "."), ("(at)", "(dot)"), (" (at) ", " dot "), ("[at]", "[dot]"))[draw.integers(5)]
        mailbox, host = text.split("@")
        return mailbox + at + host.replace(".", dot)
    if kind == IP:
        return text.replace(".", ("[.]", "(.)", " . ")[draw.integers(3)])
    digits = _digits(text)
    if kind == CARD:
        return "-. /"[draw.integers(4)].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    shapes = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{}/{} {}", "001 {} {} {}", "00{}-{}-{}")
    return shapes[draw.integers(len(shapes))].format(area, office, line)


def harmless(draw: np.random.Generator) -> str:
    """A date, time, amount, version, measure or key: numbers that are no personal data."""
    shape = ("9999-99-99", "99.99.9999", "99:99", "9,999.99", "9.9", "9.99.9", "999", "99999", "999999999", "9999999999999", "99/99/99", "x" * 32)
    signs = string.digits + "abcdef"
    return "".join(
        signs[draw.integers(16 if c == "x" else 10)] if c in "9x" else c for c in shape[draw.integers(len(shape))]
    )


def training_windows(docs: DataFrame, text: str, most: int = TRAINING_WINDOWS) -> list[str]:
    """Text around numbers and addresses: ``most`` windows around each kind of data and around other hints."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, windows = [], []
            for body in batch.column(0):
                body = body.as_py() or ""
                hint = HINTS.search(body)
                spans = list(shaped_spans(body)) if hint else []
                if hint and not spans:
                    spans = [(len(KINDS), *hint.span())]
                for kind, start, end in spans:
                    middle = (start + end) // 2
                    kinds.append(kind)
                    windows.append(body[max(0, middle - WINDOW // 2) : middle + WINDOW // 2])
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(windows, pa.string())], ["kind", "window"])

    windows = docs.select(text).mapInArrow(cut, "kind int, window string")
    place = F.row_number().over(W.partitionBy("kind").orderBy(F.xxhash64("window"), "window"))
    chosen = windows.withColumn("place", place).where(F.col("place") <= most)
    return [row.window for row in chosen.orderBy("kind", "place").collect()]


def labelled_windows(windows: list[str], draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of windows whose data the patterns label: as they are, respelled, and with harmless numbers instead."""
    codes, tags = [], []
    for window in chain(windows, windows, windows):
        change, pieces, spans, at, length = len(codes) // max(len(windows), 1), [], [], 0, 0
        for kind, start, end in sorted(shaped_spans(window), key=lambda span: span[1:]):
            if start < at:
                continue
            own = window[start:end]
            if change:
                own = respelled(kind, own, draw) if change == 1 else harmless(draw)
            pieces += [window[at:start], own]
            length += start - at
            if change < 2:
                spans.append((kind, length, length + len(own)))
            length, at = length + len(own), end
        new = "".join([*pieces, window[at:]])
        # Data stands anywhere in the windows that are read later, so it must do so here.
        shift = int(draw.integers(0, WINDOW // 2))
        row = np.full(2 * WINDOW + len(new), PADDING)
        row[: len(new)] = sign_codes(new)
        row_tags = span_tags(spans, len(row))
        inside = row_tags[shift] % 2 == 0 and row_tags[shift] > 0
        start = 0 if inside else shift
        codes.append(row[start : start + WINDOW])
        tags.append(row_tags[start : start + WINDOW])
    return np.array(codes).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


def learn_personal_data(docs: DataFrame, text: str = "text") -> Weights:
    """Fits the tagger on a bounded sample of windows, labelled by the patterns."""
    windows = training_windows(docs, text)
    codes, tags = labelled_windows(windows, np.random.default_rng(SEED))
    return fit_tagger(codes, tags, len(KINDS), TRAINING_ROUNDS, SEED)


def window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a hint; every hint lies in two of them, away from the edge of one."""
    half = WINDOW // 2
    cells = {hint.start() // half for hint in HINTS.finditer(text)}
    return sorted({max(0, cell - back) * half for cell in cells for back in (0, 1)})


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a span is no part of a longer word or number."""
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def confirmed(kind: int, text: str) -> tuple[int, int] | None:
    """The part of a tagged text that holds what the kind needs, however it is spelled; None if nothing does."""
    if kind == EMAIL:
        address = SPELLED_EMAIL.search(text)
        return address and address.span()
    count = len(_digits(text))
    enough = kind == IP or count in (CARD_DIGITS if kind == CARD else PHONE_DIGITS)
    return (0, len(text)) if enough and is_valid(kind, text) else None


def reconciled(text: str, plain: list[Span], tagged: list[tuple[int, int, int, int]]) -> list[Span]:
    """Of the tagged (edge, kind, start, end) spans of all windows, those that hold for the text as a whole.

    A window sees a span best far from its edges, so of spans that overlap, the one with the
    largest ``edge`` stays. Plain spans come first.
    """
    taken, kept = [span[1:] for span in plain], []
    for _, kind, first, last in sorted(tagged, key=lambda span: (-span[0], *span[1:])):
        if not (part := confirmed(kind, text[first:last])):
            continue
        start, end = first + part[0], first + part[1]
        free = all(end <= other_start or other_end <= start for other_start, other_end in taken)
        if free and stands_alone(text, start, end):
            taken.append((start, end))
            kept.append((kind, start, end))
    return kept


def tagged_spans(texts: list[str], weights: Weights) -> list[list[tuple[int, int, int, int]]]:
    """(edge, kind, start, end) of what the tagger finds in the windows of each text."""
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    windows = ((row, start) for row, text in enumerate(texts) for start in window_starts(text))
    while part := [window for window, _ in zip(windows, range(WINDOWS_AT_ONCE))]:
        codes = np.full((len(part), WINDOW), PADDING)
        for at, (row, start) in enumerate(part):
            own = sign_codes(texts[row][start : start + WINDOW])
            codes[at, : len(own)] = own
        for (row, first), tags in zip(part, best_tags(weights, codes)):
            for kind, start, end in tag_spans(tags) if tags.any() else ():
                left = start if first else WINDOW
                right = WINDOW - end if first + WINDOW < len(texts[row]) else WINDOW
                # What touches an edge goes on in the next window, which has it whole.
                if min(left, right) > 0 and first + end <= len(texts[row]):
                    found[row].append((min(left, right), kind, first + start, first + end))
    return found


def find_personal_data(docs: DataFrame, weights: Weights, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns ``doc_id`` and ``found``: kind, code-point span and ``plain`` of all personal data of each row.

    ``plain`` marks what the patterns find; the rest the tagger adds where no plain span
    lies. Spans are in order of kind and start. Null and empty texts have none; repeated
    rows are searched each; an empty table gives an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = []
                for body, tagged in zip(texts, tagged_spans(texts, weights)):
                    plain = plain_spans(body)
                    spans = [(*span, True) for span in plain]
                    spans += [(*span, False) for span in reconciled(body, plain, tagged)]
                    found.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in sorted(spans)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, _FOUND)], ["doc_id", "found"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(search, f"doc_id {kind}, found {FOUND}")


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind and a fingerprint of the plain ones, and every span."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn_personal_data(docs))
    plain = F.filter("found", lambda s: s["plain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_list(plain).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
