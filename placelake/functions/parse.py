"""Parsing landed text: Python-literal dicts, numbers, references, places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def py_dict_as_json(col: Column) -> Column:
    """Python-literal dict text to JSON text: a bare ``None`` value becomes ``null``.

    Single-quoted keys and values are left for the JSON reader, which accepts
    single quotes; apostrophes inside double-quoted values are kept.
    """
    return F.regexp_replace(col, r"(:\s*)None(\s*[,}])", "$1null$2")


def py_dict_to_map(col: Column, value_type: str = "string") -> Column:
    """Python-literal dict text to ``map<string, value_type>``, in text order.

    NULL or unparseable text gives NULL; ``{}`` gives an empty map.
    """
    return F.from_json(py_dict_as_json(col), f"map<string,{value_type}>",
                       {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def parse_number(col: Column) -> Column:
    """Text that is a number and nothing else, else NULL.

    A bare cast would also take type suffixes (``45d``), which are not numbers
    in landed text. Thousands separators do not parse.
    """
    text = col.cast("string")
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def reference_year(col: Column) -> Column:
    """``'Dec/23'`` gives 2023: 2000 plus the two digits after the first ``/``."""
    digits = F.regexp_extract(col, r"^[^/]*/(\d{2})", 1)
    return (F.lit(2000) + digits.try_cast("int")).cast("int")


def first_number(col: Column) -> Column:
    """First number in free text: digits, optional ``.digits``, optional exponent."""
    return F.regexp_extract(col, r"\d+(?:\.\d+)?(?:[eE][+-]?\d+)?", 0).try_cast("double")


def split_place(col: Column) -> tuple[Column, Column]:
    """``'City, Country'`` or ``'City, Region, Country'`` to (city, country)."""
    parts = F.transform(F.split(col, ","), lambda p: F.trim(p))
    country = F.when(F.size(parts) >= 3, F.get(parts, 2)).otherwise(F.get(parts, 1))
    return F.get(parts, 0), country
