"""JSON of any shape as flat rows."""

import json

import pytest

from ledgerline.functions.json_values import parsed_values


@pytest.mark.parametrize("text, want", [
    ('{"a": {"B c": [1, "x", {}]}, "t": [], "n": null}', [("$.a.B c[0]", "number", "1"), ("$.a.B c[1]", "string", "x"), ("$.a.B c[2]", "object", None),
                                                         ("$.t", "array", None), ("$.n", "null", None)]),
    ("[1e3, -0, 2.50, 12345678901234567890123, true]", [("$[0]", "number", "1000"), ("$[1]", "number", "0"), ("$[2]", "number", "2.50"),
                                                         ("$[3]", "number", "12345678901234567890123"), ("$[4]", "boolean", "true")]),
    (' "\\u00e9\\n" ', [("$", "string", "é\n")]), ('"\\ud800"', [("$", "string", "?")]), ("1e999999999", [("$", "number", "1e999999999")]),
    *[(text, [(None, None, None)]) for text in (None, "", " ", "{", '{"a": 1} x', "{'a': 1}", "NaN", "[1,]", "[" * 100_000)]])
def test_values(text, want):
    assert parsed_values(text) == want
