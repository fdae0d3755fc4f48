"""Explicit schemas of the cell model and of the stored tables.

Schemas are fixed up front; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Defaults of an unset cell field: generation -1, alive false, neighbour count 0.
DEFAULT_GENERATION = -1
DEFAULT_ALIVE = False
DEFAULT_NEIGHBOR_COUNT = 0

CELL = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("generation", T.LongType()),
    T.StructField("alive", T.BooleanType()),
])

COORD = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
])

COUNTED_CELL = T.StructType(CELL.fields + [T.StructField("neighbor_count", T.LongType())])

# Raw starting records: cells as they landed, with the file they came in.
INITIAL_CELLS = T.StructType(CELL.fields + [T.StructField("source_file", T.StringType())])

# A keyed record log in the envelope of a message log export.
CELL_LOG = T.StructType([
    T.StructField("record_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("time_type", T.IntegerType()),
])

# Counted-cell contributions with arrival order and event time.
CELL_COUNTS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("generation", T.LongType()),
    T.StructField("alive", T.BooleanType()),
    T.StructField("neighbor_count", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
])

DENSITY_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("birth", T.ArrayType(T.LongType())),
    T.StructField("survive", T.ArrayType(T.LongType())),
    T.StructField("passes", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# User activity events; ts is a wall-clock timestamp without time zone.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLES = {
    "initial_cells": INITIAL_CELLS,
    "cell_log": CELL_LOG,
    "cell_counts": CELL_COUNTS,
    "density_rules": DENSITY_RULES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "events": EVENTS,
}
