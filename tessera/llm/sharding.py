"""Contiguous shards of nearly equal byte size.

Rows keep the order in which they stand in the table's files.  The bytes of
every run of some thousand rows are summed where the rows are read; prefix sums
over those totals say in which runs a shard begins, and only those runs are
looked at row by row.  A small table tells where shards begin in each file; a row's shard
is the last one that begins before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.file_order import FILE, ROW, from_files, in_order
from tessera.workspace import cut_lineage

RUN_ROWS = 4096


def text_size(text: Column) -> Column:
    """Bytes of a text as UTF-8 plus one for its end; a null text has only the latter."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _runs(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each run of rows, with the bytes and rows before it in the table."""
    run = rows.groupBy("file", "run").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("row").alias("row"))
    files = run.groupBy("file").agg(F.sum("bytes").alias("file_bytes"), F.sum("rows").alias("file_rows"))
    order = Window.orderBy(in_order(F.col("file")))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        "file",
        F.coalesce(F.sum("file_bytes").over(before), F.lit(0)).alias("bytes_before_file"),
        F.coalesce(F.sum("file_rows").over(before), F.lit(0)).alias("rows_before_file"),
        F.sum("file_bytes").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    inside = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return run.join(files, "file").select(
        "file", "run", "row", "bytes", "total",
        (F.col("bytes_before_file") + F.coalesce(F.sum("bytes").over(inside), F.lit(0))).alias("bytes_before"),
        (F.col("rows_before_file") + F.coalesce(F.sum("rows").over(inside), F.lit(0))).alias("rows_before"),
    )


def _shard_at(byte: Column, shards: int) -> Column:
    """The shard in which a byte of the whole table lies."""
    return F.least(F.floor(byte.cast("decimal(38,1)") * shards / F.col("total")), F.lit(shards - 1)).cast("int")


def _place_rows(docs: DataFrame, text_col: str, *columns: Column) -> DataFrame:
    return docs.select(*columns, F.col(FILE).alias("file"), F.col(ROW).alias("row"), F.floor(F.col(ROW) / RUN_ROWS).alias("run"), text_size(F.col(text_col)).alias("size"))


def _shard_starts(rows: DataFrame, runs: DataFrame, shards: int) -> DataFrame:
    """For each file, as ``starts``, the rows at which shards begin in it, and the shard in which its first row lies.

    ``position`` is the number of the shard's first row in the whole table.  There are as
    many entries as files and shards together.
    """
    first, last = _shard_at(F.col("bytes_before"), shards), _shard_at(F.col("bytes_before") + F.col("bytes"), shards)
    whole = runs.where(first == last).select(first.alias("shard"), "file", "row", F.col("rows_before").alias("position"))
    before = Window.partitionBy("file", "run").orderBy("row")
    mixed = (
        rows.join(runs.where(first < last).drop("row"), ["file", "run"])
        .withColumn("middle", F.col("bytes_before") + F.sum("size").over(before) - F.col("size") / 2)
        .withColumn("position", F.col("rows_before") + F.row_number().over(before) - 1)
        .select(_shard_at(F.col("middle"), shards).alias("shard"), "file", "row", "position")
    )
    begins = whole.unionByName(mixed).groupBy("shard").agg(F.min(F.struct("position", "file", "row")).alias("at"))
    begins = begins.select("at.file", "at.row", F.struct("shard", "at.position").alias("start"))
    files = runs.select("file").distinct().select("file", F.lit(-1).cast("long").alias("row"), F.lit(None).cast(begins.schema["start"].dataType).alias("start"))
    so_far = Window.orderBy(in_order(F.col("file")), "row").rowsBetween(Window.unboundedPreceding, 0)
    marks = begins.unionByName(files).withColumn("start", F.last("start", ignorenulls=True).over(so_far)).where(F.col("start").isNotNull())
    starts = marks.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("row", "start.shard", "start.position"))).alias("starts"))
    # Written, so that Spark knows its size when it chooses how to join it.
    return cut_lineage(starts, "shard_starts")


def _start_of(row: Column, starts: Column) -> Column:
    """The last shard start at or before a row."""
    return F.element_at(F.filter(starts, lambda start: start["row"] <= row), -1)


def with_shards(docs: DataFrame, shards: int, text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, a number from 0 to ``shards`` - 1.

    Each shard is a contiguous stretch of the table whose size differs from an
    equal share by less than one row's; a row larger than a share can leave
    shards empty.  A column named ``shard_col`` is replaced.  An empty table
    gives no rows.
    """
    docs = from_files(docs)
    rows = _place_rows(docs, text_col)
    starts = _shard_starts(rows, cut_lineage(_runs(rows), "shard_runs"), shards)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__doc"), F.col(FILE).alias("file"), F.col(ROW).alias("__row"))
    placed = whole.join(starts, "file").select("__doc.*", _start_of(F.col("__row"), F.col("starts"))["shard"].alias("__shard"))
    return placed.withColumn(shard_col, F.col("__shard")).drop("__shard")


def shard_places(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and place within the shard of each document, with its size and checksum.

    ``slot`` counts the rows of a shard from 0 without gaps, in table order.  Null
    texts have size 1 and the checksum of the empty text.
    """
    docs = from_files(docs)
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    rows = _place_rows(docs, "text", F.col("doc_id"), crc.alias("text_crc32"))
    runs = cut_lineage(_runs(rows), "shard_runs")
    starts = _shard_starts(rows, runs, shards)
    number = F.row_number().over(Window.partitionBy("file", "run").orderBy("row")) - 1
    numbered = rows.join(runs.select("file", "run", "rows_before"), ["file", "run"]).withColumn("position", F.col("rows_before") + number)
    return numbered.join(starts, "file").withColumn("start", _start_of(F.col("row"), F.col("starts"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("start.shard").alias("shard"), (F.col("position") - F.col("start.position")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
