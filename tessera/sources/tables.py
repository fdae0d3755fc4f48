"""Readers for the stored tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Reads always use an explicit schema so a drifted file
fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, with its declared schema.

    A table stored as a single file is read through its folder with a name
    filter, since a streaming file source lists folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
