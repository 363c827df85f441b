"""Column expressions over captured HTTP exchanges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_ok(status: Column) -> Column:
    """A successful exchange: any status below 400."""
    return F.coalesce(status < 400, F.lit(False))


def header(headers: Column, name: str) -> Column:
    """The value of header `name`, its name compared case-insensitively; NULL when absent."""
    wanted = name.lower()
    values = F.transform(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == wanted),
                         lambda e: e["value"])
    return F.try_element_at(values, F.lit(1))


def header_integer(headers: Column, name: str) -> Column:
    """A header whose value is an integer, as bigint; NULL when absent or not an integer."""
    raw = F.trim(header(headers, name))
    return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint"))


def comparable_map(m: Column) -> Column:
    """A map as a sorted array of entries, so two maps can be compared for equality."""
    return F.array_sort(F.map_entries(m))
