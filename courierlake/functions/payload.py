"""Decoding of message-bus payloads into typed fields, with a reject reason.

A payload is parsed into Spark's ``VARIANT`` type (``try_parse_json``), which keeps the
JSON type of every value. That lets the decoder tell a JSON integer from a quoted number or a
decimal, which a schema-driven ``from_json`` would silently coerce. Everything stays JVM-side.

Reasons, in the order they are tested:

* ``not_utf8``   the bytes are not valid UTF-8;
* ``not_json``   not one parseable JSON value (an empty payload counts here);
* ``not_object`` a JSON number, string, array or null;
* ``bad_type``   an object where a known key is present, not null and of the wrong JSON type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_TYPE = "bad_type"

# JSON kinds as reported by schema_of_variant for a scalar value.
_NULL_KINDS = ("VOID",)
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_STRING_KINDS = ("STRING",)

# A bare NaN as the value of a key; GPS devices send it for a missing fix. The pattern walks over
# whole quoted texts from the start, so a NaN written inside a text is never touched.
_NAN_VALUE = r'''\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*NaN\s*[,}]))*+:\s*)NaN'''
# Stands behind the payload while it is parsed, so that anything after the first value shows.
_END = "~end~"


@dataclass(frozen=True)
class PayloadField:
    name: str
    kind: str  # "integer", "number" or "string"
    spark_type: str


STATUS_FIELDS = (
    PayloadField("order_id", "integer", "bigint"),
    PayloadField("courier_id", "string", "string"),
    PayloadField("status", "string", "string"),
    PayloadField("ts", "string", "string"),
)

GPS_FIELDS = (
    PayloadField("courier_id", "string", "string"),
    PayloadField("lat", "number", "double"),
    PayloadField("lon", "number", "double"),
    PayloadField("ts", "string", "string"),
)


def _parsed(text: Column) -> Column:
    """The payload text and an end mark, parsed as one JSON array; null if that is not JSON.

    Spark's parser stops after the first complete value and ignores what follows. In an array,
    trailing text breaks the parse or moves the end mark from its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _only_value(parsed: Column) -> Column:
    """The payload's value, or null if the payload held none or more than one."""
    ended = F.try_variant_get(parsed, "$[1]", "string") == _END
    single = F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(ended & single, F.variant_get(parsed, "$[0]", "variant"))


def _kind_ok(kind: Column, expected: str) -> Column:
    allowed_null = kind.isNull() | kind.isin(*_NULL_KINDS)
    if expected == "integer":
        return allowed_null | kind.isin(*_INTEGER_KINDS)
    if expected == "string":
        return allowed_null | kind.isin(*_STRING_KINDS)
    # any JSON number: integer, decimal or double
    return (
        allowed_null
        | kind.isin(*_INTEGER_KINDS)
        | kind.startswith("DECIMAL")
        | kind.isin("DOUBLE", "FLOAT")
    )


def decode_frame(df: DataFrame, data: str, fields: tuple[PayloadField, ...], allow_nan: bool = False) -> DataFrame:
    """Add ``reason`` and one column per payload field to ``df``, decoding column ``data``.

    ``reason`` is null for an accepted payload; the field values are then the payload's own
    values, unchanged, with missing or null keys as null and extra keys ignored. For a rejected
    payload every field is null. ``allow_nan`` accepts a bare ``NaN`` token as a number.

    The work is split into successive projections (text, parsed variant, kinds and values,
    reason) so that the JSON text is parsed once per row: Spark keeps a costly expression that
    is referenced several times in its own projection instead of inlining it everywhere.
    """
    text = F.col(data).cast("string")
    staged = df.withColumns({"_text": text, "_p0": _parsed(text)})
    if allow_nan:
        # Only payloads that fail the strict parse are retried with NaN read as a number.
        retried = _parsed(F.regexp_replace(F.col("_text"), _NAN_VALUE, "$10"))
        staged = staged.withColumn("_p", F.coalesce(F.col("_p0"), retried))
    else:
        staged = staged.withColumn("_p", F.col("_p0"))
    staged = staged.withColumn("_v", _only_value(F.col("_p")))
    v = F.col("_v")
    parts = {"_top": F.schema_of_variant(v), "_utf8": F.is_valid_utf8(F.col("_text"))}
    for f in fields:
        parts[f"_k_{f.name}"] = F.schema_of_variant(F.variant_get(v, f"$.{f.name}", "variant"))
        value = F.try_variant_get(v, f"$.{f.name}", f.spark_type)
        if allow_nan and f.kind == "number":
            # A retried payload carried a NaN somewhere; read its numbers with Spark's JSON
            # reader, which accepts NaN, instead of the placeholder put in for parsing.
            lenient = F.from_json(F.col("_text"), f"{f.name} double").getField(f.name)
            value = F.when(F.col("_p0").isNull(), lenient).otherwise(value)
        parts[f"_x_{f.name}"] = value
    staged = staged.withColumns(parts)
    type_ok = None
    for f in fields:
        ok = _kind_ok(F.col(f"_k_{f.name}"), f.kind)
        type_ok = ok if type_ok is None else (type_ok & ok)
    reason = (
        F.when(~F.col("_utf8"), F.lit(NOT_UTF8))
        .when(v.isNull(), F.lit(NOT_JSON))
        .when(~F.col("_top").startswith("OBJECT"), F.lit(NOT_OBJECT))
        .when(~type_ok, F.lit(BAD_TYPE))
    )
    staged = staged.withColumn("_reason", reason)
    # The decoded values leave through a generator (a one-element inline). A later filter on
    # them (reason is null, valid coordinates) cannot be pushed below a generator, so it never
    # copies the parsing expressions into the scan; each row is parsed exactly once.
    decoded = F.struct(
        F.col("_reason").alias("reason"),
        *[F.when(F.col("_reason").isNull(), F.col(f"_x_{f.name}")).alias(f.name) for f in fields],
    )
    passthrough = [c for c in df.columns]
    return staged.select(*passthrough, F.inline(F.array(decoded)))


def decode_status_frame(df: DataFrame, data: str = "data") -> DataFrame:
    """Order-status message: order_id a JSON integer, courier_id, status and ts strings."""
    return decode_frame(df, data, STATUS_FIELDS)


def decode_gps_frame(df: DataFrame, data: str = "data") -> DataFrame:
    """Courier position: courier_id and ts strings, lat and lon numbers (a bare NaN allowed)."""
    return decode_frame(df, data, GPS_FIELDS, allow_nan=True)


def payload_object_keys(data: Column | str) -> Column:
    """Top-level keys of a payload that is valid UTF-8 holding a JSON object (a bare NaN
    allowed), else null. Types of the values do not matter."""
    raw = F.col(data) if isinstance(data, str) else data
    text = raw.cast("string")
    readable = F.when(_parsed(text).isNull(), F.regexp_replace(text, _NAN_VALUE, "$10")).otherwise(text)
    variant = _only_value(_parsed(readable))
    is_object = F.is_valid_utf8(text) & F.schema_of_variant(variant).startswith("OBJECT")
    return F.when(is_object, F.json_object_keys(readable))


def encode_json(*columns: Column | str) -> Column:
    """One JSON object per row from the given columns; nulls are written as JSON null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
