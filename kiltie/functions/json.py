"""Typed field access on JSON response bodies.

Bodies are parsed once into Spark's VARIANT type. Unlike a schema-driven
`from_json`, a variant keeps each value's JSON type, so a field can insist on
its declared type: a title given as a number, or a count given as a string, is
NULL rather than silently converted. All of it runs on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(body: Column) -> Column:
    """The body (UTF-8 bytes or text) as a VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(body.cast("string"))


def is_object(body: Column) -> Column:
    """True when the body is a JSON object (not an array, scalar or invalid text)."""
    return has_object(parse(body), "$")


def _at(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """The JSON type name of the value at `path` (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, ...)."""
    return F.schema_of_variant(_at(v, path))


def text(v: Column, path: str) -> Column:
    """A JSON string at `path`, exactly as sent; NULL for any other type."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer(v: Column, path: str) -> Column:
    """A JSON integer at `path` that fits 64 bits; NULL for strings, fractions and the rest."""
    return F.when(json_type(v, path).isin(*_INTEGRAL), F.try_variant_get(v, path, "bigint"))


def whole_number(v: Column, path: str) -> Column:
    """A whole number: a JSON integer, a number with a zero fraction, or such a number as text."""
    kind = json_type(v, path)
    raw = F.try_variant_get(v, path, "string")
    numeric = kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    as_text = F.regexp_extract(raw, r"^(-?[0-9]+)(\.0+)?$", 1)
    from_text = F.when(raw.rlike(r"^-?[0-9]+(\.0+)?$"), as_text.try_cast("bigint"))
    as_double = F.try_variant_get(v, path, "double")
    from_number = F.when(as_double == F.floor(as_double), F.try_variant_get(v, path, "bigint"))
    return F.when(numeric, from_number).when(kind == "STRING", from_text)


def digit_integer(v: Column, path: str) -> Column:
    """A JSON integer, or a string of digits and nothing else; NULL otherwise."""
    kind = json_type(v, path)
    raw = F.try_variant_get(v, path, "string")
    return (F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, path, "bigint"))
            .when((kind == "STRING") & raw.rlike(r"\A[0-9]+\z"), raw.try_cast("bigint")))


def truncated_number(v: Column, path: str) -> Column:
    """Any finite number, or numeric text, truncated toward zero; NULL otherwise."""
    kind = json_type(v, path)
    raw = F.try_variant_get(v, path, "string")
    numeric = kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    as_text = (kind == "STRING") & raw.rlike(r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z")
    value = F.when(numeric | as_text, raw.try_cast("double"))
    exact = F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, path, "bigint"))
    return F.coalesce(exact, F.when(~F.isnan(value), value.try_cast("bigint")))


def items(v: Column, path: str) -> Column:
    """The JSON array at `path` as array<variant>; NULL when it is absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def count(v: Column, path: str) -> Column:
    """How many items the JSON array at `path` has; 0 when it is absent or not an array."""
    found = items(v, path)
    return F.when(found.isNotNull(), F.size(found)).otherwise(0).cast("int")


def has_object(v: Column, path: str) -> Column:
    """True when `path` holds a JSON object (tested without describing its contents)."""
    return F.try_variant_get(v, path, "map<string,variant>").isNotNull()
