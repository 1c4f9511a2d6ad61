"""Helpers over Spark's VARIANT type for open JSON records.

A body is parsed once with ``try_parse_json``; an object is cast to
``map<string, variant>`` and each field's JSON type is read with
``schema_of_variant``. Everything runs in the JVM; no Python per row."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# A text field holding a decimal number, as accepted for required amounts.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A text field holding an integer, as accepted for required whole numbers.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def last_value_wins(spark: SparkSession) -> None:
    """Let a JSON field named twice keep its last value instead of failing
    the parse (a session setting read when bodies are parsed)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(body: Column) -> Column:
    """The body as VARIANT when it is one JSON object (surrounding white
    space allowed), else NULL.

    The parser stops behind the first complete value. So the body is parsed
    as the first element of an array that ends with the body's digest: with
    anything behind the object, those two are not all that the array holds."""
    digest = F.md5(body)
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    items = F.try_variant_get(both, "$", "array<variant>")
    first = F.try_element_at(items, F.lit(1))
    whole = (F.size(items) == 2) & (as_string(F.try_element_at(items, F.lit(2))) == digest)
    return F.when(whole & F.schema_of_variant(first).startswith("OBJECT"), first)


def as_field_map(obj: Column) -> Column:
    return obj.cast("map<string,variant>")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number_type(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def is_nested_type(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")
