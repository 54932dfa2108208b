"""Append-only Parquet stores with a commit log.

A *store* is a folder of tables. Each write adds one batch folder per table
(``<table>/batch_id=<id>/``); the batch becomes visible only when a row for it
is appended to the store's shared commit log (``_commits``), written after
every table of the batch is complete. So

* a job that dies mid-write leaves an uncommitted batch that readers ignore,
* several tables written under one batch id (a forecast run and its alerts)
  become visible together, and
* a rerun can look up what is already committed and skip it, and
* the highest id given out so far is known without reading the tables.

A store table may sit on top of a read-only *base* table (the table as first
delivered); reads return the base rows plus every committed batch.

Nothing is ever rewritten, so rows are deleted by their ids: a batch of table
``deleted_<table>`` names them, and reads leave them out from its commit on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("label", T.StringType()),
        T.StructField("top_ids", T.MapType(T.StringType(), T.LongType())),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


IDS = T.StructType([T.StructField("id", T.LongType())])


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now rather than at the first action
        return df
    except AnalysisException:
        return None


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files under ``path``, or an empty frame when nothing was written there yet."""
    found = _read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


class Store:
    """A folder of append-only tables sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.bases = dict(bases or {})

    def _table_dir(self, table: str) -> str:
        return os.path.join(self.root, table)

    def commits(self) -> DataFrame:
        return _read_or_empty(self.spark, os.path.join(self.root, "_commits"), COMMIT_SCHEMA)

    def committed(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of ``table`` from committed batches only, with their ``batch_id``."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.StringType())])
        rows = _read_or_empty(self.spark, self._table_dir(table), full)
        done = self.commits().select("batch_id").distinct()
        return rows.join(done, "batch_id", "left_semi").select(*[f.name for f in full.fields])

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Base rows plus committed rows of ``table`` without deleted ones, in ``schema``'s columns."""
        wanted = names = [f.name for f in schema.fields]
        deletes = _read_or_none(self.spark, self._table_dir(f"deleted_{table}"), IDS) is not None
        if deletes and "id" not in names:
            schema, names = T.StructType([*schema.fields, *IDS.fields]), [*names, "id"]
        out = self.committed(table, schema).select(*names)
        base = self.bases.get(table)
        if base is not None:
            out = base.select(*names).unionByName(out)
        if deletes:
            out = out.join(self.committed(f"deleted_{table}", IDS), "id", "left_anti")
        return out.select(*wanted)

    def write_batch(self, frames: dict[str, DataFrame], label: str = "", numbered: str | None = None) -> str:
        """Write every frame as one batch of its table, then commit them together.

        ``numbered`` names the table whose rows got ids from :meth:`next_id`; the
        commit then carries the highest of them.
        """
        batch_id = uuid.uuid4().hex
        for table, df in frames.items():
            df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(
                self._table_dir(table)
            )
        top_ids = {numbered: self._top_id(numbered, batch_id)} if numbered else {}
        commit = self.spark.createDataFrame(
            [(batch_id, sorted(frames), label, top_ids)],
            "batch_id string, tables array<string>, label string, top_ids map<string, bigint>",
        ).withColumn("committed_at", F.localtimestamp())
        commit.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_commits"))
        return batch_id

    def _top_id(self, table: str, batch_id: str) -> int | None:
        """The highest id in one batch; null for a batch without rows."""
        path = os.path.join(self._table_dir(table), f"batch_id={batch_id}")
        ids = _read_or_empty(self.spark, path, IDS)
        return ids.agg(F.max("id")).first()[0]

    def next_id(self, table: str, schema: T.StructType) -> int:
        """One more than the largest id stored so far (base included); 1 for an empty table.

        The commit log knows it once a numbered batch is committed; only before
        that are the stored ids read. One writer at a time may number a table.
        """
        top = self.commits().agg(F.max(F.try_element_at("top_ids", F.lit(table)))).first()[0]
        if top is None:
            top = self.read(table, schema).agg(F.max("id")).first()[0]
        return int(top or 0) + 1


def with_new_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Adds unique ids from ``first_id`` upward.

    ``df`` must be materialised (checkpointed) so the ids are the same if a task
    is retried; ids are unique but not dense.
    """
    return df.withColumn("id", F.lit(first_id) + F.monotonically_increasing_id())
