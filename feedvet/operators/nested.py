"""Contracts for documents with lists and freely named keys, as one SQL expression over a parsed line.

A schema becomes an expression that gives the violations of one value; the schemas nested in it are applied to
list elements and to an object's members by functions over arrays, at any depth, with the place of each value.
Nothing leaves the row, so checking stays one narrow pass.

Parsing forgets how a number was written.  So each number of a line is first put in quotes, behind a mark;
its digits then decide whether it is an integer and how it compares, however many there are.
"""

from __future__ import annotations

import json
from decimal import Decimal
from itertools import count
from typing import Any

from feedvet.functions.numbers import beyond_sql, exact_form_sql, not_multiple_sql
from feedvet.operators.keywords import REFERENCE, target

# A code point that Unicode keeps for internal use, so no text begins with it.
MARK = "\ufdd0"
# All up to the next number outside of quotes, and that number.
_TO_NUMBER = r'\\G((?>[^"0-9-]++|"(?>[^"\\\\]++|\\\\.)*+")*+)(-?[0-9][-+.0-9eE]*+)'

VIOLATIONS = (
    "ARRAY<STRUCT<keyword: STRING, category: STRING, pointer: STRING, "
    "schema_pointer: STRING, expected: STRING, found: STRING, bound: DOUBLE, value: DOUBLE>>"
)
_NONE = f"CAST(array() AS {VIOLATIONS})"
_MAP, _LIST = "map<string,variant>", "array<variant>"


def quoted_numbers_sql(line: str) -> str:
    """SQL text of a line whose numbers are marked texts."""
    return f"regexp_replace({line}, '(?s){_TO_NUMBER}', '$1\"{MARK}$2\"')"


def same_value_sql(value: str) -> str:
    """SQL text of a text that two values share if they are equal: numbers by value, objects in any order of keys."""
    form = exact_form_sql("substring_index(p, '\"', 1)")
    number = f"transform(array({form}), f -> concat_ws(' ', '{MARK}', f.sign, f.place, f.digits))[0]"
    rest = "substring(p, length(substring_index(p, '\"', 1)) + 1)"
    return f"array_join(transform(split(to_json({value}), '{MARK}'), (p, i) -> IF(i = 0, p, concat({number}, {rest}))), '')"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, default=lambda number: float(number) if isinstance(number, Decimal) else str(number))


def _escaped(key: str) -> str:
    return f"replace(replace({key}, '~', '~0'), '/', '~1')"


class Nested:
    """Builds the violations expression of a contract."""

    def __init__(self, document: dict, deep: bool, category) -> None:
        self.document, self.deep, self.category, self.names = document, deep, category, count()

    def _let(self, value: str, body) -> str:
        """``body`` over a value that is computed once; it gives an array."""
        name = f"v{next(self.names)}"
        return f"flatten(transform(array({value}), {name} -> {body(name)}))"

    def violations(self, schema: dict, value: str, pointer: str, place: str = "") -> str:
        """SQL text of the array of what ``value`` breaks; ``place`` is where the schema stands."""
        while REFERENCE in schema:
            place, schema = schema[REFERENCE][1:], target(self.document, schema[REFERENCE])
        if not schema:
            return _NONE
        kind = (
            f"CASE WHEN startswith({{x}}.text, '{MARK}') THEN IF({{x}}.text RLIKE '[.eE]', 'number', 'integer') WHEN startswith({{x}}.kind, 'OBJECT') THEN 'object' "
            "WHEN startswith({x}.kind, 'ARRAY') THEN 'array' WHEN {x}.kind = 'VOID' THEN 'null' ELSE lower({x}.kind) END"
        )

        def read(x: str) -> str:
            text = f"IF({x}.kind = 'STRING', try_variant_get({x}.value, '$', 'string'), NULL)"
            return self._let(f"named_struct('at', {x}.at, 'value', {x}.value, 'kind', {x}.kind, 'text', {text})", typed)

        def typed(x: str) -> str:
            number = f"IF(startswith({x}.text, '{MARK}'), {exact_form_sql(f'substring({x}.text, 2)')}, NULL)"
            exact = number if {"minimum", "maximum", "multipleOf"} & set(schema) else "NULL"
            parts = f"'at', {x}.at, 'value', {x}.value, 'kind', {kind.format(x=x)}, 'text', {x}.text, 'exact', {exact}"
            parts += f", 'members', try_variant_get({x}.value, '$', '{_MAP}')" if self._about(schema, "object") else ""
            parts += f", 'items', try_variant_get({x}.value, '$', '{_LIST}')" if self._about(schema, "array") else ""
            return self._let(f"named_struct({parts})", lambda y: self._checked(schema, y, place))

        return self._let(f"named_struct('at', {pointer}, 'value', {value}, 'kind', schema_of_variant({value}))", read)

    @staticmethod
    def _about(schema: dict, kind: str) -> bool:
        names = {
            "object": {"required", "properties", "patternProperties", "additionalProperties", "minProperties", "maxProperties", "dependencies"},
            "array": {"items", "additionalItems", "minItems", "maxItems", "uniqueItems"},
        }
        return bool(names[kind] & set(schema))

    def _checked(self, schema: dict, x: str, place: str) -> str:
        own = [
            f"IF({broken}, named_struct('keyword', '{keyword}', 'category', '{self.category(keyword)}', 'pointer', {x}.at, 'schema_pointer', {_text(place)}, "
            f"'expected', {_text(expected if isinstance(expected, str) else _json(expected))}, 'found', {found}, "
            f"'bound', {self._double(expected)}, 'value', IF({x}.kind IN ('integer', 'number'), CAST(substring({x}.text, 2) AS DOUBLE), NULL)), NULL)"
            for keyword, broken, expected, found in self._rules(schema, x, place)
        ]
        broken = f"CAST(array_compact(array({', '.join(own)})) AS {VIOLATIONS})" if own else _NONE
        inside = [*self._members(schema, x, place), *self._elements(schema, x, place)]
        if not inside:
            return broken
        if self.deep:
            return f"concat({', '.join([broken, *inside])})"
        return self._let(f"named_struct('own', {broken})", lambda o: f"IF(size({o}.own) > 0, {o}.own, concat({', '.join([_NONE, *inside])}))")

    @staticmethod
    def _double(expected: Any) -> str:
        number = isinstance(expected, (int, float, Decimal)) and not isinstance(expected, bool)
        return f"CAST('{expected}' AS DOUBLE)" if number else "CAST(NULL AS DOUBLE)"

    def _rules(self, schema: dict, x: str, place: str):
        """(keyword, condition, what is expected, what is found) of the keywords about a value itself."""
        shown = f"replace(to_json({x}.value), '{MARK}', '')"
        text, number, members, items = f"{x}.kind = 'string'", f"{x}.exact IS NOT NULL", f"{x}.kind = 'object'", f"{x}.kind = 'array'"
        for keyword, wanted in schema.items():
            if keyword == "type":
                kinds = {wanted} if isinstance(wanted, str) else set(wanted)
                kinds |= {"integer"} if "number" in kinds else set()
                yield keyword, f"{x}.kind NOT IN ({', '.join(map(_text, sorted(kinds)))})", wanted, f"{x}.kind"
            elif keyword == "enum" and wanted and all(isinstance(value, str) for value in wanted):
                yield keyword, f"NOT ({text} AND {x}.text IN ({', '.join(map(_text, wanted))}))", wanted, shown
            elif keyword == "enum":
                values = [same_value_sql(f"parse_json({quoted_numbers_sql(_text(self._exact_json(value)))})") for value in wanted]
                yield keyword, f"NOT coalesce({same_value_sql(f'{x}.value')} IN ({', '.join(values)}), false)" if values else "true", wanted, shown
            elif keyword == "pattern":
                yield keyword, f"{text} AND NOT {x}.text RLIKE {_text(wanted)}", wanted, f"{x}.text"
            elif keyword in ("minLength", "maxLength"):
                yield keyword, f"{text} AND char_length({x}.text) {'<' if keyword == 'minLength' else '>'} {wanted}", wanted, f"CAST(char_length({x}.text) AS STRING)"
            elif keyword in ("minimum", "maximum"):
                strict = schema.get(f"exclusive{keyword.capitalize()}", False)
                yield keyword, f"{number} AND {beyond_sql(f'{x}.exact', wanted, keyword == 'maximum', strict)}", wanted, shown
            elif keyword == "multipleOf":
                yield keyword, f"{number} AND {not_multiple_sql(f'{x}.exact', wanted)}", wanted, shown
            elif keyword == "required":
                absent = f"array_except(CAST(array({', '.join(map(_text, wanted))}) AS ARRAY<STRING>), map_keys({x}.members))"
                yield keyword, f"{members} AND size({absent}) > 0", wanted, f"to_json({absent})"
            elif keyword in ("minProperties", "maxProperties"):
                yield keyword, f"{members} AND size({x}.members) {'<' if keyword == 'minProperties' else '>'} {wanted}", wanted, f"CAST(size({x}.members) AS STRING)"
            elif keyword == "additionalProperties" and wanted is False:
                extra = f"filter(map_keys({x}.members), k -> NOT {self._named(schema, 'k')})"
                yield keyword, f"{members} AND size({extra}) > 0", wanted, f"to_json({extra})"
            elif keyword == "dependencies":
                lacks = [
                    f"(map_contains_key({x}.members, {_text(key)}) AND NOT map_contains_key({x}.members, {_text(other)}))"
                    for key, others in wanted.items() if isinstance(others, list) for other in others
                ]
                if lacks:
                    yield keyword, f"{members} AND ({' OR '.join(lacks)})", {k: v for k, v in wanted.items() if isinstance(v, list)}, f"to_json(map_keys({x}.members))"
            elif keyword in ("minItems", "maxItems"):
                yield keyword, f"{items} AND size({x}.items) {'<' if keyword == 'minItems' else '>'} {wanted}", wanted, f"CAST(size({x}.items) AS STRING)"
            elif keyword == "uniqueItems" and wanted:
                different = f"size(array_distinct(transform({x}.items, e -> {same_value_sql('e')})))"
                yield keyword, f"{items} AND {different} < size({x}.items)", wanted, shown
            elif keyword == "additionalItems" and wanted is False and isinstance(schema.get("items"), list):
                yield keyword, f"{items} AND size({x}.items) > {len(schema['items'])}", len(schema["items"]), f"CAST(size({x}.items) AS STRING)"
            elif keyword in ("allOf", "anyOf", "oneOf", "not"):
                parts = [wanted] if keyword == "not" else wanted
                passed = " + ".join(f"IF(size({self.violations(part, f'{x}.value', f'{x}.at', f'{place}/{keyword}/{i}')}) = 0, 1, 0)" for i, part in enumerate(parts))
                test = {"allOf": f"< {len(parts)}", "anyOf": "= 0", "oneOf": "<> 1", "not": "= 1"}[keyword]
                yield keyword, f"({passed}) {test}", len(parts), f"CAST(({passed}) AS STRING)"

    @staticmethod
    def _exact_json(value: Any) -> str:
        """JSON text with all digits of its numbers."""
        if isinstance(value, Decimal):
            return str(value)
        if isinstance(value, list):
            return f"[{','.join(map(Nested._exact_json, value))}]"
        if isinstance(value, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{Nested._exact_json(v)}" for k, v in value.items()) + "}"
        return json.dumps(value, ensure_ascii=False)

    @staticmethod
    def _named(schema: dict, key: str) -> str:
        """SQL text that is true for a key with a schema of its own, by name or by pattern."""
        tests = [f"{key} RLIKE {_text(pattern)}" for pattern in schema.get("patternProperties", {})]
        names = schema.get("properties", {})
        tests += [f"{key} IN ({', '.join(map(_text, names))})"] if names else []
        return f"({' OR '.join(tests)})" if tests else "false"

    def _members(self, schema: dict, x: str, place: str):
        """What an object's members break."""
        for key, part in schema.get("properties", {}).items():
            if part:
                token = key.replace("~", "~0").replace("/", "~1")
                inside = self.violations(part, f"{x}.members[{_text(key)}]", f"concat({x}.at, {_text('/' + token)})", f"{place}/properties/{token}")
                yield f"IF({x}.kind = 'object' AND map_contains_key({x}.members, {_text(key)}), {inside}, {_NONE})"
        free = [(f"e.key RLIKE {_text(pattern)}", part, f"{place}/patternProperties/{pattern}") for pattern, part in schema.get("patternProperties", {}).items()]
        other = schema.get("additionalProperties")
        free += [(f"NOT {self._named(schema, 'e.key')}", other, f"{place}/additionalProperties")] if isinstance(other, dict) else []
        for test, part, where in free:
            inside = self.violations(part, "e.value", f"concat({x}.at, '/', {_escaped('e.key')})", where)
            yield f"IF({x}.kind = 'object', flatten(transform(filter(map_entries({x}.members), e -> {test}), e -> {inside})), {_NONE})"
        for key, part in schema.get("dependencies", {}).items():
            if isinstance(part, dict):
                inside = self.violations(part, f"{x}.value", f"{x}.at", f"{place}/dependencies/{key}")
                yield f"IF({x}.kind = 'object' AND map_contains_key({x}.members, {_text(key)}), {inside}, {_NONE})"

    def _elements(self, schema: dict, x: str, place: str):
        """What a list's elements break."""
        parts, other = schema.get("items", {}), schema.get("additionalItems")
        if isinstance(parts, dict):
            parts, other, where = [], parts, f"{place}/items"
        else:
            where = f"{place}/additionalItems"
        for i, part in enumerate(parts):
            inside = self.violations(part, f"{x}.items[{i}]", f"concat({x}.at, '/{i}')", f"{place}/items/{i}")
            yield f"IF({x}.kind = 'array' AND size({x}.items) > {i}, {inside}, {_NONE})"
        if isinstance(other, dict) and other:
            inside = self.violations(other, "e", f"concat({x}.at, '/', CAST(i AS STRING))", where)
            yield f"IF({x}.kind = 'array', flatten(transform({x}.items, (e, i) -> IF(i >= {len(parts)}, {inside}, {_NONE}))), {_NONE})"
