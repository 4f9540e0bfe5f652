"""Rows to JSON objects and back.

Encoding keeps every key (NULL becomes ``null``), writes decimals as quoted
text with their scale (``"40.00"``) and dates as ISO text, so decoding under
the table's schema gives the row back exactly.

Decoding is strict: a payload is accepted only when it is one JSON object,
has no key outside the schema, and every present value converts exactly to
its column type.  Payloads that read exactly as :func:`rows_to_json` writes them
are decoded under the schema at once; any other is parsed into a variant, and
everything else reads that.  All of it runs as built-in expressions, with no
Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .dates import parse_iso_date

JSON_OPTIONS = {"ignoreNullFields": "false"}


#: Types written as quoted text.
_AS_TEXT = (T.DecimalType, T.DateType, T.TimestampNTZType, T.TimestampType)


def _encodable(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, _AS_TEXT):
        c = c.cast("string")
    return c.alias(field.name)


def _as_written(payload: Column, row: str, schema: T.StructType) -> Column:
    """Whether encoding the decoded struct ``row`` again gives ``payload``, letter by letter.

    Then nothing was lost, rounded or left out in decoding.  Dates must have four-digit years.
    """
    again = [(F.col(f"{row}.`{f.name}`").cast("string") if isinstance(f.dataType, _AS_TEXT) else F.col(f"{row}.`{f.name}`")).alias(f.name)
             for f in schema.fields]
    days = [F.coalesce(F.year(F.col(f"{row}.`{f.name}`")).between(1, 9999), F.lit(True)) for f in schema.fields if isinstance(f.dataType, T.DateType)]
    return reduce(lambda a, b: a & b, days, F.to_json(F.struct(*again), JSON_OPTIONS) == payload)


def rows_to_json(df: DataFrame, columns: list[str] | None = None, out: str = "json") -> Column:
    """A JSON object per row holding ``columns`` (all by default)."""
    names = columns or df.columns
    fields = [df.schema[name] for name in names]
    return F.to_json(F.struct(*[_encodable(f) for f in fields]), JSON_OPTIONS).alias(out)


#: Type names of JSON values, as variants report them.
_TEXT, _WHOLE, _BOOLEAN, _NULL = "STRING", "BIGINT", "BOOLEAN", "VOID"
_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

OUT_OF_RANGE, WRONG_VALUE = "out_of_range", "wrong_value"


def parse_object(payload: Column) -> Column:
    """The payload as a variant; NULL unless it is one strictly valid JSON object.

    It is parsed inside a wrapper with an end mark, so text after the object breaks
    the wrapper or hides the mark.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"row":'), payload, F.lit(',"end":0}')))
    whole = (F.try_variant_get(wrapped, "$.end", "int") == 0) & (F.size(F.try_variant_get(wrapped, "$", "map<string,variant>")) == 2)
    return F.when(whole & F.schema_of_variant(F.try_variant_get(wrapped, "$.row", "variant")).startswith("OBJECT"),
                  F.try_variant_get(wrapped, "$.row", "variant"))


def convert(value: Column, to: T.DataType) -> tuple[Column, Column]:
    """A JSON value (a variant) as a column value, and why it does not convert.

    * Text columns take JSON strings, booleans ``true`` and ``false``.
    * Integer columns take whole JSON numbers that fit; quoted ones are text.
    * Decimals are numbers or numeric text within precision and scale, never rounded.
    * Dates are ``yyyy-MM-dd`` text naming an existing date.
    * Absent values and ``null`` give NULL, without a fault.

    The fault is NULL, ``out_of_range`` for numbers that are only too large or too
    small, or ``wrong_value``.
    """
    kind, text = F.schema_of_variant(value), value.try_cast("string")
    whole = (kind == _WHOLE) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$") | ((kind == "DOUBLE") & (F.abs(text.try_cast("double")) >= 1e38))
    fault = F.lit(WRONG_VALUE)
    if isinstance(to, _INTEGERS):
        out = F.when(kind == _WHOLE, text.try_cast(to))
        beyond = whole & text.try_cast(to).isNull()
        fault = F.when(beyond, OUT_OF_RANGE).otherwise(fault)
    elif isinstance(to, T.DecimalType):
        fraction = f"(\\.[0-9]{{1,{to.scale}}})?" if to.scale else ""
        exact = ((kind == _TEXT) | kind.startswith("DECIMAL") | whole) & (text.rlike(f"^-?[0-9]+{fraction}\\z") | (kind == "DOUBLE"))
        out = F.when(exact, text.try_cast(to))
        fault = F.when(exact, OUT_OF_RANGE).otherwise(fault)
    elif isinstance(to, T.DateType):
        out = F.when(kind == _TEXT, parse_iso_date(text))
    elif isinstance(to, T.BooleanType):
        out = F.when(kind == _BOOLEAN, text.try_cast(to))
    elif isinstance(to, T.StringType):
        out = F.when(kind == _TEXT, text)
    else:
        out = text.try_cast(to)
    return out, F.when(value.isNotNull() & (kind != _NULL) & out.isNull(), fault)


def json_to_rows(df: DataFrame, payload: str, schema: T.StructType, keep: list[str] | None = None,
                 ok_col: str = "__ok") -> DataFrame:
    """Decode ``payload`` into the schema's columns plus a boolean ``ok_col``.

    ``ok_col`` is true only for one valid JSON object without keys outside the schema
    whose values all convert (see :func:`convert`).  Objects in the form that
    :func:`rows_to_json` writes take a short way to the same values.  The parse and each
    value have projections of their own, which Catalyst keeps apart, so nothing is worked out twice.
    """
    kept = [*(keep or []), payload]
    names = schema.fieldNames()
    read = df.select(*kept, F.from_json(payload, schema).alias("__read"))
    plain = read.select(*kept, F.when(_as_written(F.col(payload), "__read", schema), F.col("__read")).alias("__plain"))
    parsed = plain.select(*kept, "__plain", F.when(F.col("__plain").isNull(), parse_object(F.col(payload))).alias("__object"))
    values = [F.try_variant_get("__object", f"$['{name}']", "variant").alias(f"__{name}") for name in names]
    keys = F.map_keys(F.try_variant_get("__object", "$", "map<string,variant>"))
    known = F.coalesce(F.size(F.array_except(keys, F.array(*map(F.lit, names)))) == 0, F.lit(False))
    converted = [convert(F.col(f"__{f.name}"), f.dataType) for f in schema.fields]
    ok = reduce(lambda a, b: a & b, [fault.isNull() for _, fault in converted], F.col("__known"))
    short = F.struct(*[F.col(f"__plain.`{name}`").alias(name) for name in names], F.lit(True).alias(ok_col))
    long = F.struct(*[value.alias(name) for name, (value, _) in zip(names, converted)], ok.alias(ok_col))
    row = F.when(F.col("__plain").isNotNull(), short).otherwise(long)
    # Unfolded from an array: a filter on a decoded value then stays above the decoding, which it would repeat otherwise.
    return parsed.select(*kept, "__plain", known.alias("__known"), *values).select(*kept, F.inline(F.array(row)))


def json_faults(df: DataFrame, payload: str, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Why payloads do not decode: ``keep``, ``column_name`` and ``reason``, a row per fault.

    A payload that is not one valid JSON object has a single row with an empty column
    name and ``not_json``.  Otherwise keys outside the schema are ``unknown_key``, and
    values have the faults of :func:`convert`.
    """
    parsed = df.select(*keep, parse_object(F.col(payload)).alias("__object"))
    entries = F.map_entries(F.try_variant_get("__object", "$", "map<string,variant>"))
    broken = parsed.where("__object is null").select(*keep, F.lit("").alias("column_name"), F.lit("not_json").alias("reason"))
    each = parsed.where("__object is not null").select(*keep, F.explode(entries).alias("__entry")).select(
        *keep, F.col("__entry.key").alias("column_name"), F.col("__entry.value").alias("__value"))
    types = {f.dataType for f in schema.fields}
    faults = [F.when(F.col("column_name").isin([f.name for f in schema.fields if f.dataType == t]), convert(F.col("__value"), t)[1]) for t in types]
    reason = F.when(~F.col("column_name").isin(schema.fieldNames()), "unknown_key").otherwise(F.coalesce(*faults))
    return broken.unionByName(each.select(*keep, "column_name", reason.alias("reason")).where("reason is not null"))
