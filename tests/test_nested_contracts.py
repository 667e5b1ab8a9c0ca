"""Contracts about lists, free keys and dependent keys against a plain recursive model, and exact numbers."""

import json
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedvet.functions.numbers import beyond_sql, exact_form_sql, not_multiple_sql
from feedvet.operators import checks
from feedvet.operators.parse import parse_lines
from tests.brute_force import json_type, parse
from tests.helpers import line_frame

HOUR = {"type": "object", "required": ["h"], "additionalProperties": False, "properties": {"h": {"type": "integer", "minimum": 0, "maximum": 23}, "t": {"type": ["number", "null"]}}}
CONTRACT = {
    "type": "object",
    "required": ["id", "hours"],
    "properties": {
        "id": {"type": "string", "pattern": "^[A-Z]", "minLength": 2, "maxLength": 4},
        "hours": {"type": "array", "minItems": 1, "maxItems": 3, "items": {"$ref": "#/definitions/hour"}},
        "span": {"items": [{"type": "integer"}, {"type": "string"}], "additionalItems": False},
        "more": {"items": [{"type": "integer"}], "additionalItems": {"type": "boolean"}},
        "unique": {"type": "array", "uniqueItems": True},
        "one": {"enum": [1, "a", {"b": [1.5, None], "a": True}, -0.5]},
        "step": {"multipleOf": Decimal("0.1"), "minimum": Decimal("-273.15"), "exclusiveMinimum": True},
        "a/b~c": {"maxProperties": 1, "minProperties": 1},
        "any": {"anyOf": [{"type": "string"}, {"items": {"type": "integer"}, "type": "array"}], "not": {"enum": ["no"]}},
    },
    "patternProperties": {"^x_": {"type": "number"}, "_y$": {"minimum": 5}},
    "additionalProperties": {"type": "string", "maxLength": 3},
    "dependencies": {"lat": ["lon"], "lon": {"required": ["lat"], "properties": {"lat": {"maxLength": 2}}}},
    "definitions": {"hour": HOUR},
}
# Made-up lines, good ones and ones with faults at every depth.
LINES = [
    '{"id": "AB", "hours": [{"h": 1, "t": null}, {"h": 24}, {"h": 1.0, "t": "x", "z": 1}, 4]}',
    '{"id": "\\u0041\\"1 2", "hours": [], "x_a": "1", "x_b_y": 4, "q_y": 4, "free": "long text", "odd": 5}',
    '{"id": 7, "hours": {}, "span": [1, "a", 3], "more": [1, true, 0, "x"], "lat": "abc", "note": 1}',
    '{"id": "AB", "hours": [{"h": 12345678901234567890.0}, {"h": 2e1}, {"h": -1}], "lon": "a"} trailing 5',
    '{"id": "AB", "hours": [{"h": 0}], "unique": [1, 1.0], "one": 1.0, "step": 0.30, "lat": "a", "lon": "b"}',
    '{"id": "AB", "hours": [{"h": 0}], "unique": [{"a": 1, "b": [2]}, {"b": [20e-1], "a": 1.00}], "one": {"a": true, "b": [15e-1, null]}}',
    '{"id": "AB", "hours": [{"h": 0}], "unique": ["1", 1, true, null, [], {}, [1]], "one": {"a": true, "b": [null, 1.5]}}',
    '{"id": "AB", "hours": [{"h": 0}], "step": -273.15, "one": "a", "any": ["a"]}',
    '{"id": "AB", "hours": [{"h": 0}], "step": -273.14999999999999999999999999999999999999999999999, "one": -5E-1, "any": [1]}',
    '{"id": "AB", "hours": [{"h": 0}], "step": 99999999999999999999999999999999999999999999.1, "a/b~c": {}, "any": "no"}',
    '{"id": "AB", "hours": [{"h": 0}], "step": 1e400, "a/b~c": {"p": 1, "q": 2}, "one": []}',
    '{"id": "ABCDE", "id": "AB", "hours": [{"h": 0, "h": 99}]}',
    "[1]", "5", '"text"', "null", "", "not json", '{"id": "AB", "hours": [{"h": 01}]}',
]


def same(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return set(a) == set(b) and all(same(a[k], b[k]) for k in a)
    numbers = {"integer", "number"}
    return a == b and (json_type(a) == json_type(b) or {json_type(a), json_type(b)} <= numbers)


def plain(schema, value, at=""):
    """All violations as (pointer, keyword)."""
    while "$ref" in schema:
        schema = CONTRACT["definitions"][schema["$ref"].rpartition("/")[2]]
    kind, out = json_type(value), []

    def rule(keyword, broken):
        if keyword in schema and broken(schema[keyword]):
            out.append((at, keyword))

    rule("type", lambda t: not {kind, "number" if kind == "integer" else kind} & ({t} if isinstance(t, str) else set(t)))
    rule("enum", lambda values: not any(same(value, v) for v in values))
    rule("anyOf", lambda parts: all(plain(p, value) for p in parts))
    rule("not", lambda part: not plain(part, value))
    if kind == "string":
        rule("pattern", lambda p: not re.search(p, value))
        rule("minLength", lambda n: len(value) < n)
        rule("maxLength", lambda n: len(value) > n)
    if kind in ("integer", "number"):
        rule("minimum", lambda n: value < n or schema.get("exclusiveMinimum") and value == n)
        rule("maximum", lambda n: value > n)
        rule("multipleOf", lambda n: Fraction(value) % Fraction(n) != 0)
    if kind == "array":
        rule("minItems", lambda n: len(value) < n)
        rule("maxItems", lambda n: len(value) > n)
        rule("uniqueItems", lambda _: any(same(a, b) for i, a in enumerate(value) for b in value[:i]))
        items, other = schema.get("items", {}), schema.get("additionalItems", {})
        rule("additionalItems", lambda part: part is False and len(value) > len(items))
        for i, element in enumerate(value):
            part = items if isinstance(items, dict) else items[i] if i < len(items) else other or {}
            out += plain(part, element, f"{at}/{i}")
    if kind == "object":
        free, patterns, other = schema.get("properties", {}), schema.get("patternProperties", {}), schema.get("additionalProperties", {})
        rule("required", lambda names: set(names) - set(value))
        rule("minProperties", lambda n: len(value) < n)
        rule("maxProperties", lambda n: len(value) > n)
        rule("dependencies", lambda needs: any(k in value and isinstance(n, list) and set(n) - set(value) for k, n in needs.items()))
        rule("additionalProperties", lambda part: part is False and set(value) - set(free))
        for key, member in value.items():
            parts = [free[key]] if key in free else []
            parts += [part for pattern, part in patterns.items() if re.search(pattern, key)]
            for part in parts or [other or {}]:
                out += plain(part, member, f"{at}/{key.replace('~', '~0').replace('/', '~1')}")
        for key, part in schema.get("dependencies", {}).items():
            out += plain(part, value, at) if key in value and isinstance(part, dict) else []
    return out


@pytest.mark.parametrize("deep", [True, False])
def test_violations_at_any_depth(spark, deep):
    checked = checks.validate(parse_lines(line_frame(spark, LINES)), CONTRACT, deep=deep)
    rows = checked.select("line", "invalid", F.transform("violations", lambda v: F.struct(v["pointer"], v["keyword"])).alias("found")).collect()
    for row in rows:
        ok, value = parse(row["line"])
        want = Counter(plain(CONTRACT, value)) if ok else Counter()
        got = Counter(map(tuple, row["found"]))
        assert row["invalid"] == bool(want), row["line"]
        assert got == want if deep else got <= want, row["line"]


def test_single_keyword_checks_know_how_numbers_are_written(spark):
    lines = ['{"id": "XAW1234", "year": 12345678901234567890.0}', '{"id": "x", "year": 1899}']
    contract = {"required": ["day"], "properties": {"year": {"type": "integer", "minimum": 1900}, "id": {"pattern": "XAW", "maxLength": 3}}}
    parsed = parse_lines(line_frame(spark, lines))
    for check, want in (
        (checks.check_required, [["required"], ["required"]]), (checks.check_type, [["type"], []]), (checks.check_pattern, [[], ["pattern"]]),
        (checks.check_range, [[], ["minimum"]]), (checks.check_constraints, [["maxLength"], []]),
    ):
        got = check(parsed, checks.Contract(contract, deep=True)).orderBy("byte_offset").select("violations.keyword").collect()
        assert [r[0] for r in got] == want


def test_numbers_of_any_length(spark):
    texts = ["0", "-0.0", "0e5", "1", "1.0", "10e-1", "-1", "0.30", "3e-1", "299999999999999999999999999999999999999999999.7", "1e40", "-1e-40", "1e99999999999999999999", "123456789012345678901234567890123456789012345"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.expr(exact_form_sql("t")).alias("n"))
    bounds = [Decimal(b) for b in ("0", "1", "-1", "0.3", "1e40", "-1e-41", "123456789012345678901234567890123456789012344.5")]
    steps = [Decimal(s) for s in ("0.1", "3", "1", "7e-3", "64", "250")]
    cells = [F.expr(f"array({beyond_sql('n', b, True, False)}, {beyond_sql('n', b, False, True)})") for b in bounds]
    for row in rows.select("t", F.array(*cells).alias("beyond"), F.array(*[F.expr(not_multiple_sql("n", s)) for s in steps]).alias("off")).collect():
        huge = row["t"].endswith("99999")
        value = Decimal(10) ** 500 if huge else Decimal(row["t"])
        assert row["beyond"] == [[value > b, value <= b] for b in bounds], row["t"]
        if not huge:
            assert row["off"] == [Fraction(value) % Fraction(s) != 0 for s in steps], row["t"]


def test_unsupported_contracts_are_refused():
    for contract in ({"items": {"format": "date"}}, {"properties": {"a": {"$ref": "#"}}}, {"required": True}, {"definitions": {"a": {"const": 1}}}):
        with pytest.raises(ValueError, match="keywords"):
            checks.Contract(json.dumps(contract))
