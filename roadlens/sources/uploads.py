"""Reading uploaded CSV or text files of traffic counts into upload lines.

Every field is read as text with a declared schema, never inferred. Header
names are normalised (trimmed, lower-cased, spaces to underscores); a file
must name ``timestamp``, ``route_id`` and ``vehicle_count``. Extra columns are
dropped and absent optional ones become null. ``line_no`` is the 1-based data
line in file order, taken from each row's position in its file split.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.tables import UPLOAD_FIELDS, materialize

REQUIRED = ("timestamp", "route_id", "vehicle_count")


class UploadError(ValueError):
    """A file that cannot be ingested as a whole."""


def normalize_name(name: str) -> str:
    return re.sub(" ", "_", name.strip().lower())


def read_upload_csv(
    spark: SparkSession,
    path: str,
    upload_id: int,
    uploaded_by: int | None = None,
    uploaded_at: str | None = None,
) -> DataFrame:
    """Lines of one uploaded file in the upload-lines shape.

    Raises :class:`UploadError` for an unsupported extension, a missing
    required column, or a file without data lines.
    """
    if not path.lower().endswith((".csv", ".txt")):
        raise UploadError(f"unsupported file type: {path}")
    header = spark.read.text(path).limit(1).collect()
    if not header:
        raise UploadError("empty file")
    names = [normalize_name(n) for n in next(iter(_split_header(header[0][0])))]
    missing = sorted(set(REQUIRED) - set(names))
    if missing:
        raise UploadError(f"missing required columns: {', '.join(missing)}")
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    raw = raw.withColumn("_split", F.col("_metadata.file_block_start")).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    raw = raw.withColumn("_within", F.row_number().over(Window.partitionBy("_split").orderBy("_seq")))
    # Rows before each split: one row per split, so this window is tiny.
    offsets = raw.groupBy("_split").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    raw = raw.join(F.broadcast(offsets.select("_split", "_offset")), "_split")
    line_no = F.col("_offset") + F.col("_within")
    fields = []
    for f in UPLOAD_FIELDS:
        fields.append(F.col(f"c{names.index(f)}").alias(f) if f in names else F.lit(None).cast("string").alias(f))
    stamp = F.lit(uploaded_at).cast("timestamp_ntz") if uploaded_at else F.localtimestamp()
    lines = raw.select(
        F.lit(upload_id).cast("long").alias("upload_id"),
        F.lit(path.rsplit("/", 1)[-1]).alias("file_name"),
        F.lit(uploaded_by).cast("long").alias("uploaded_by"),
        stamp.alias("uploaded_at"),
        line_no.cast("int").alias("line_no"),
        *fields,
    )
    if lines.limit(1).count() == 0:
        raise UploadError("file has a header but no data lines")
    return lines


def _normalized(name: Column) -> Column:
    return F.replace(F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")), F.lit(" "), F.lit("_"))


def _widest_header(spark: SparkSession, folder: str) -> int:
    """An upper bound of the columns that any file of ``folder`` has: the commas of its first line, and one."""
    # Numbers, unlike texts, are summed up in a hash table, without sorting all lines.
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("seq"),
        F.regexp_count("value", F.lit(",")).alias("commas"),
        "_metadata.file_block_start",
    )
    first = lines.where("file_block_start = 0").groupBy("path").agg(F.min_by("commas", "seq").alias("commas"))
    return (first.agg(F.max("commas")).first()[0] or 0) + 1


def read_upload_folder(
    spark: SparkSession, folder: str, uploaded_by: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Lines of all files in ``folder`` in the upload-lines shape, and ``file_name, reason`` of files refused whole.

    All files are read in one scan, each by its own header. A file's upload id is a
    hash of its path, so a file taken in once is known again; its upload time is the
    time it was last changed.
    """
    names = [f"c{i}" for i in range(_widest_header(spark, folder))]
    scan = spark.read.schema(", ".join(f"{n} string" for n in names)).option("escape", '"').csv(folder)
    raw = scan.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"),
        F.array(*names).alias("cells"),
    )
    raw = materialize(raw, "upload_cells")
    splits = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    files = raw.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    # One number per file finds the headers where they lie, without sorting all lines.
    heads = splits.groupBy("path").agg(F.min_by("first_seq", "split").alias("seq")).select("seq")
    headers = raw.join(F.broadcast(heads), "seq").select("path", F.transform("cells", _normalized).alias("header"))
    files = files.join(headers, "path")
    # The scan skips files without a byte, but lists them.
    listed = spark.createDataFrame(
        [(path, unquote(path.rsplit("/", 1)[-1])) for path in scan.inputFiles()], "listed string, file_name string"
    )
    # Listings and scans may write the same path with one or three slashes after the scheme.
    plain = [F.regexp_replace(c, "^([a-z0-9]+):/+", "$1:/") for c in ("path", "listed")]
    missing = F.array_except(F.array(*map(F.lit, sorted(REQUIRED))), F.col("header"))
    reason = (
        F.when(~F.lower("file_name").rlike(r"\.(csv|txt)\z"), "unsupported file type")
        .when(F.col("n").isNull(), "empty file")
        .when(F.size(missing) > 0, F.concat(F.lit("missing required columns: "), F.array_join(missing, ", ")))
        .when(F.col("n") == 1, "no data lines")
    )
    judged = materialize(
        listed.join(files, plain[0] == plain[1], "left").select("path", "header", "file_name", reason.alias("reason")),
        "upload_files",
    )
    lines = (
        raw.join(judged.where("reason is null").drop("reason"), "path")
        .join(splits, ["path", "split"])
        .withColumn("line_no", (F.col("offset") + F.col("seq") - F.col("first_seq")).cast("int"))
        .where("line_no > 0")
    )
    cells = [F.try_element_at("cells", F.nullif(F.array_position("header", f), F.lit(0)).cast("int")).alias(f) for f in UPLOAD_FIELDS]
    lines = lines.select(
        F.xxhash64("path").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("upload_id"),
        "file_name",
        F.lit(uploaded_by).cast("long").alias("uploaded_by"),
        "uploaded_at",
        "line_no",
        *cells,
    )
    return lines, judged.where("reason is not null").select("file_name", "reason")


def _split_header(line: str):
    import csv

    return csv.reader([line])
