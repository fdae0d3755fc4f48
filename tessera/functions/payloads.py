"""Cell record codec for log payloads: UTF-8 JSON objects.

Decoding is built from Spark's variant functions, so it runs in the JVM and
checks JSON types exactly: ``1`` is an integer, ``1.0`` and ``"1"`` are not.
A payload is checked in this order and the first failure is its reason:

``not_utf8``       the bytes are not valid UTF-8
``not_json``       the text is not one JSON value
``not_object``     the value is not a JSON object
``bad_coordinate`` ``x`` or ``y`` absent, null, not an integer or outside 64 bits
``bad_field``      ``generation`` or ``neighborCount`` present, not null and not an
                   integer, or ``alive`` present, not null and not a boolean

A null payload is a tombstone: it has no reason and no values.  Absent or
null optional fields take the cell defaults (-1, false, 0).  Of a repeated field
the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import ColumnOrName, col
from tessera.schemas import DEFAULT_ALIVE, DEFAULT_GENERATION, DEFAULT_NEIGHBOR_COUNT

# Type names that schema_of_variant reports for JSON integers within 64 bits.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Schema name of a JSON null inside a variant.
JSON_NULL = "VOID"

REASONS = ("not_utf8", "not_json", "not_object", "bad_coordinate", "bad_field")

DECODED_COLUMNS = ("reason", "x", "y", "generation", "alive", "neighbor_count")

_DECODED = "_decoded"
# Second element appended to every payload before parsing.  The parser stops
# after the first complete value and ignores what follows, so a payload is one
# JSON value exactly when "[payload, sentinel]" parses to two elements whose
# second is this string.
_SENTINEL = "end-of-payload-6d1c2f"


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _is_integer(t: Column) -> Column:
    return F.coalesce(t.isin(INTEGER_TYPES), F.lit(False))


def _optional_ok(t: Column, allowed: list[str]) -> Column:
    return t.isNull() | (t == F.lit(JSON_NULL)) | t.isin(allowed)


def _once(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Catalyst inlines a projected column into every expression that reads it,
    for instance when it pushes a filter below the projection, so a parsed
    payload referenced twenty times would be parsed twenty times.  A lambda
    variable is bound once, whatever reads the result.
    """
    return F.transform(F.array(value), body)[0]


def decode_struct(payload: ColumnOrName = "payload") -> Column:
    """One struct per payload: reason, x, y, generation, alive, neighbor_count (see module doc)."""
    p = col(payload)
    text = p.cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(f'\n,"{_SENTINEL}"]'))
    parsed = F.when(p.isNotNull() & F.is_valid_utf8(text), F.try_parse_json(wrapped))

    def from_wrapped(w: Column) -> Column:
        single = ((F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
                  & F.variant_get(w, "$[2]", "variant").isNull())
        first = F.when(F.coalesce(single, F.lit(False)), F.variant_get(w, "$[0]", "variant"))
        return _once(F.coalesce(first, F.when(w.isNull(), _with_repeated_fields(p, text))), lambda v: _cell_struct(p, text, v))

    return _once(parsed, from_wrapped)


# The cell fields of an object and the mark after it, each with its own JSON type.
_LOOSE_FIELDS = "array<struct<x:variant,y:variant,generation:variant,alive:variant,neighborCount:variant,end:string>>"


def _with_repeated_fields(p: Column, text: Column) -> Column:
    """The cell fields of an object that names a field more than once; the last one counts.

    The variant parser refuses such objects unless the session allows them.
    """
    marked = F.concat(F.lit("["), text, F.lit(f'\n,{{"end":"{_SENTINEL}"}}]'))
    return _once(F.when(p.isNotNull() & F.is_valid_utf8(text), F.from_json(marked, _LOOSE_FIELDS)), lambda values: F.when(
        (F.size(values) == 2) & (F.get(values, F.lit(1))["end"] == F.lit(_SENTINEL)), F.to_variant_object(F.get(values, F.lit(0)))))


# The five cell fields as a struct, for extracting all values with one cast.
_CELL_FIELDS = "struct<x:bigint,y:bigint,generation:bigint,alive:boolean,neighborCount:bigint>"
_FIELD_NAMES = ("x", "y", "generation", "alive", "neighborCount")


def _cell_struct(p: Column, text: Column, v: Column) -> Column:
    types = F.struct(F.schema_of_variant(v).alias("top"),
                     *[_field_type(v, name).alias(name) for name in _FIELD_NAMES])
    return _once(types, lambda t: _once(_reason(p, text, v, t), lambda r: _values(p, v, r)))


def _reason(p: Column, text: Column, v: Column, t: Column) -> Column:
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(v.isNull(), F.lit("not_json"))
            .when(~t["top"].startswith("OBJECT"), F.lit("not_object"))
            .when(~(_is_integer(t["x"]) & _is_integer(t["y"])), F.lit("bad_coordinate"))
            .when(~(_optional_ok(t["generation"], INTEGER_TYPES) & _optional_ok(t["neighborCount"], INTEGER_TYPES)
                    & _optional_ok(t["alive"], ["BOOLEAN"])), F.lit("bad_field")))


def _values(p: Column, v: Column, r: Column) -> Column:
    valid = p.isNotNull() & r.isNull()
    fields = F.when(valid, F.try_variant_get(v, "$", _CELL_FIELDS))
    return _once(fields, lambda c: F.struct(
        r.alias("reason"),
        c["x"].alias("x"),
        c["y"].alias("y"),
        F.when(valid, F.coalesce(c["generation"], F.lit(DEFAULT_GENERATION).cast("long"))).alias("generation"),
        F.when(valid, F.coalesce(c["alive"], F.lit(DEFAULT_ALIVE))).alias("alive"),
        F.when(valid, F.coalesce(c["neighborCount"], F.lit(DEFAULT_NEIGHBOR_COUNT).cast("long")))
        .alias("neighbor_count"),
    ))


def with_decoded(df: DataFrame, payload: ColumnOrName = "payload") -> DataFrame:
    """Add ``reason`` and the decoded cell columns x, y, generation, alive, neighbor_count.

    ``reason`` is null for valid payloads and tombstones; decoded columns are
    null unless the payload is valid.  Decoded columns replace columns of the
    same name.
    """
    keep = [c for c in df.columns if c not in DECODED_COLUMNS]
    return df.select(*keep, decode_struct(payload).alias(_DECODED)).select(
        *keep, *[F.col(f"{_DECODED}.{c}").alias(c) for c in DECODED_COLUMNS])


def encode_cell(x: ColumnOrName = "x", y: ColumnOrName = "y", generation: ColumnOrName = "generation",
                alive: ColumnOrName = "alive", neighbor_count: ColumnOrName | None = "neighbor_count",
                present: Column | None = None) -> Column:
    """UTF-8 JSON bytes of one cell object; null where ``present`` is false (a tombstone)."""
    fields = [col(x).cast("long").alias("x"), col(y).cast("long").alias("y"),
              col(generation).cast("long").alias("generation"), col(alive).cast("boolean").alias("alive")]
    if neighbor_count is not None:
        fields.append(col(neighbor_count).cast("long").alias("neighborCount"))
    encoded = F.encode(F.to_json(F.struct(*fields)), "UTF-8")
    if present is not None:
        return F.when(present, encoded)
    return encoded


def decode_records(df: DataFrame, payload: ColumnOrName = "payload", format: str = "json") -> DataFrame:
    """Typed cell columns from binary record values (see ``with_decoded``).

    ``format="avro"`` needs Spark's Avro package on the class path and a
    writer schema; only JSON is built in.
    """
    if format != "json":
        raise ValueError(f"unsupported record format {format!r}; only json is built in")
    return with_decoded(df, payload)


def encode_records(df: DataFrame, value: str = "payload", format: str = "json") -> DataFrame:
    """The inverse of ``decode_records``: a binary JSON value per row, null for rows without
    coordinates (a tombstone row carries no cell)."""
    if format != "json":
        raise ValueError(f"unsupported record format {format!r}; only json is built in")
    count = "neighbor_count" if "neighbor_count" in df.columns else None
    present = F.col("x").isNotNull() & F.col("y").isNotNull()
    return df.withColumn(value, encode_cell(neighbor_count=count, present=present))
