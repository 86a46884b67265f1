"""CSV export files on disk, read in parallel slices that keep each line's position.

Spark cuts a large file into slices at any byte and reads them in different
tasks.  A line's number in its file is its place within the slice plus the
lines of the file's earlier slices.  The lines are written once as read, so
that the slices cannot change between counting and numbering them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import Workspace
from .exports import parse_records, typed_lines

ENCODING = "ISO-8859-1"


def numbered_file_lines(spark: SparkSession, folder: str, encoding: str = ENCODING) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``record`` of every line of the files in ``folder``.

    Only a line feed ends a line.  Bytes are decoded in ``encoding`` after the
    split, so it must be one in which a line feed is a single byte of its own.
    """
    # File names come percent-encoded, all but the plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    read = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("slice"),
        F.monotonically_increasing_id().alias("place"),
        F.decode(F.col("value").cast("binary"), encoding).alias("record"),
    )
    lines = Workspace(spark).written("file_lines", read)
    earlier = Window.partitionBy("path").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        lines.groupBy("path", "slice")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    line_no = (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no")
    return lines.join(slices, ["path", "slice"]).select("file_name", line_no, "record")


def parse_export_files(spark: SparkSession, folder: str, encoding: str = ENCODING) -> DataFrame:
    """Every data line of the export files in ``folder`` with its fields; ``reason`` tells why a line is bad.

    Headers and empty lines are left out but keep their numbers.
    """
    lines = numbered_file_lines(spark, folder, encoding)
    return parse_records(lines.select(F.col("line_no").alias("record_id"), "file_name", F.col("line_no").alias("row_no"), "record"))


def file_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice lines of the good lines, with ``file_name`` and ``line_no``."""
    lines = typed_lines(parsed).withColumnRenamed("line_id", "line_no")
    return lines.select("file_name", "line_no", *[c for c in lines.columns if c not in ("file_name", "line_no")])


def bad_file_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines: ``file_name``, ``line_no`` and ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", F.col("row_no").alias("line_no"), "reason")
