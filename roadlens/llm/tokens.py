"""Counts the tokens of a byte-level BPE vocabulary without building token lists."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Pieces of text whose counts a task remembers; beyond it, it starts afresh.
REMEMBERED = 500_000
# How byte-level vocabularies of this family cut text before merging: clitics,
# then runs of letters, digits or other signs with one leading blank, then white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pre-tokens never reach across white space, so a text falls into pieces that recur and are counted once.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = rf" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]"
_NEVER = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


class MergeTable:
    """The merges of a tokenizer file as sorted arrays: a pair of symbols, its rank, and what it becomes."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE" or (definition.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies are supported")
        symbols = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.first = np.array([symbols[c] for c in byte_symbols()], np.int64)
        self.size = max(symbols.values()) + 1
        keys = np.array([symbols[a] * self.size + symbols[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        # A last key that no pair has keeps every search inside the table.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order.astype(np.int32), _NEVER)
        made = np.array([symbols[a + b] for a, b in pairs], np.int64)
        self.made = np.append(made[order], 0)
        self.special = sorted((t["content"] for t in definition.get("added_tokens") or ()), key=len, reverse=True)

    @classmethod
    def of_parts(cls, parts: dict) -> MergeTable:
        """The table whose ``vars`` these are; unlike the table, they can go to workers that lack this package."""
        table = cls.__new__(cls)
        vars(table).update(parts)
        return table

    def ranked(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the pair starting at each given place: its rank, and the symbol it becomes."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.searchsorted(self.keys, keys)
        pair = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(pair, self.ranks[found], _NEVER), self.made[found]


def merged_lengths(pre_tokens: list[bytes], table: MergeTable) -> np.ndarray:
    """How many symbols survive in each pre-token once no pair can be merged.

    All pre-tokens lie end to end in one array. In each round every pre-token
    merges all occurrences of its own lowest-ranked pair, left to right, at the
    same time as the others do theirs. Finished pre-tokens leave the array.
    """
    left_over = np.array([len(t) for t in pre_tokens], np.int64)
    symbols = table.first[np.frombuffer(b"".join(pre_tokens), np.uint8)]
    owner = np.repeat(np.arange(len(pre_tokens)), left_over)
    rank, made = table.ranked(symbols, owner, np.arange(len(symbols)))
    while len(symbols):
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(begins, len(owner)))
        lowest = np.minimum.reduceat(rank, begins)
        merge = (rank == np.repeat(lowest, sizes)) & (rank < _NEVER)
        # A run of equal symbols overlaps itself: every second place of the run merges.
        twice = np.flatnonzero(merge[1:] & merge[:-1])
        if len(twice):
            places = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), places, 0))
            merge &= (places - run_start) % 2 == 0
        merged = np.flatnonzero(merge)
        symbols[merged] = made[merged]
        left_over -= np.bincount(owner[merged], minlength=len(left_over))
        keep = np.repeat(lowest < _NEVER, sizes)
        keep[merged + 1] = False
        place = np.cumsum(keep) - 1
        symbols, owner, rank, made = symbols[keep], owner[keep], rank[keep], made[keep]
        # Only pairs that touch a new symbol change their rank.
        changed = place[merged]
        changed = np.concatenate([changed, changed[changed > 0] - 1])
        rank[changed], made[changed] = table.ranked(symbols, owner, changed)
    return left_over


class TokenCounter:
    """Counts tokens of texts, remembering the pieces it has merged."""

    def __init__(self, table: MergeTable, remembered: int = REMEMBERED):
        self.table, self.remembered = table, remembered
        self.known: dict[str, int] = {}
        self.pieces = re.compile(PIECES).findall
        self.pre_tokens = regex.compile(PRE_TOKENS).findall
        self.special = re.compile("|".join(map(re.escape, table.special))) if table.special else None

    def counts(self, texts: list[str]) -> list[int]:
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        found = [[piece for part in split for piece in self.pieces(part)] for split in parts]
        distinct = set().union(*found)
        if len(self.known) + len(distinct) > self.remembered:
            self.known = {}
        self.learn([piece for piece in distinct if piece not in self.known])
        count = self.known.__getitem__
        return [len(split) - 1 + sum(map(count, pieces)) for split, pieces in zip(parts, found)]

    def learn(self, pieces: list[str]) -> None:
        pre_tokens = [self.pre_tokens(piece) for piece in pieces]
        lengths = merged_lengths([t.encode() for found in pre_tokens for t in found], self.table)
        ends = np.cumsum([len(found) for found in pre_tokens], dtype=np.int64)
        totals = np.diff(np.append(0, np.cumsum(lengths))[np.append(0, ends)])
        self.known.update(zip(pieces, totals.tolist()))


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's text.

    ``vocabulary`` is the path of a tokenizer file with a byte-level BPE model; only
    its merge table, whose size the vocabulary fixes, goes to the executors. Special
    strings inside a text count as one token each. Null and empty texts have 0 bytes
    and 0 tokens; repeated rows are counted each; an empty table gives an empty one.
    """
    with open(vocabulary, encoding="utf-8") as file:
        parts = docs.sparkSession.sparkContext.broadcast(vars(MergeTable(json.load(file))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(MergeTable.of_parts(parts.value))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                sizes = [len(t.encode()) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(counter.counts(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a model's context.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.withColumn("over_limit", counts.n_tokens > CONTEXT_TOKENS)
