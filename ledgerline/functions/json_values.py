"""JSON text of any shape as a flat list of its values."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VALUES_DDL = "array<struct<path: string, type: string, value: string>>"
LONGEST_NUMBER = 1000  # digits; whole numbers written with a greater exponent stay as written


class Number(str):
    """A number as written."""

    def plain(self) -> str:
        if self.lstrip("-").isdigit():
            return "0" if self == "-0" else str(self)
        value = Decimal(self)
        return str(int(value)) if value.adjusted() < LONGEST_NUMBER and value == value.to_integral_value() else str(self)


def not_json(constant: str):
    raise ValueError(constant)


def values_of(value: object, path: str = "$") -> Iterator[tuple[str, str, str | None]]:
    """(path, type, value) of every string, number, boolean, null and empty list or object."""
    if isinstance(value, (dict, list)):
        inner = [(f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[{i}]", v) for i, v in enumerate(value)]
        for at, item in inner:
            yield from values_of(item, at)
        if not inner:
            yield path, "object" if isinstance(value, dict) else "array", None
    elif isinstance(value, Number):
        yield path, "number", value.plain()
    elif isinstance(value, bool):
        yield path, "boolean", str(value).lower()
    else:
        yield path, "null" if value is None else "string", value


def parsed_values(text: str | None) -> list[tuple[str | None, str | None, str | None]]:
    try:
        found = list(values_of(json.loads(text, parse_int=Number, parse_float=Number, parse_constant=not_json)))
    except (TypeError, ValueError, RecursionError):
        return [(None, None, None)]
    # Half a surrogate pair can be escaped in JSON but not stored as text.
    return [tuple(x if x is None else x.encode("utf-8", "replace").decode() for x in row) for row in found]


def _json_values(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(("path", "type", "value"), row)) for row in parsed_values(text)])


def json_values(text: Column) -> Column:
    """List of (path, type, value), in the order written; one element of nulls if the text is null or not exactly one
    JSON value. Of a key repeated in one object the last value counts."""
    return F.pandas_udf(_json_values, VALUES_DDL)(text)
