"""The order in which rows stand in the files of a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage

#: Place of a row: its file, and its number within the file.
FILE = "_metadata.file_path"
ROW = "_metadata.row_index"


def in_order(path: Column) -> Column:
    """Sorts files by folder and then by their number, as Spark numbers them: beyond 99,999 names no longer sort as text."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.struct(
        F.left(path, F.length(path) - F.length(name)).alias("folder"), F.regexp_extract(name, r"^part-(\d{1,18})", 1).try_cast("long").alias("number"), path.alias("path")
    )


def from_files(docs: DataFrame) -> DataFrame:
    """``docs`` such that each row knows its file and place; a computed table is written first."""
    try:
        docs.select(FILE, ROW)
        return docs
    except AnalysisException:
        return cut_lineage(docs, "ordered")


def numbered_files(docs: DataFrame) -> DataFrame:
    """For each file that ``docs`` is read from, ``file``, the hash of its path, and ``number``, its place in path order.

    The small table is written, so that Spark knows its size when it joins it.
    """
    paths = docs.select(F.col(FILE).alias("path")).distinct()
    number = F.row_number().over(Window.orderBy(in_order(F.col("path")))).cast("long")
    return cut_lineage(paths.select(F.xxhash64("path").alias("file"), number.alias("number")), "files")
