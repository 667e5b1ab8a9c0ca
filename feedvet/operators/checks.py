"""Contract checks: a JSON Schema (draft 4) contract compiled into Spark column predicates.

Each rule of a contract becomes one boolean column that is true when a line breaks it.
All rules of a contract are evaluated in the same projection as the parse, so validating a
dataset is one narrow pass with no Python on the row path.

Semantics follow draft 4 as a schema validator applies it:

* types are strict: ``"7"`` is a string, ``7.0`` a number, ``null`` a present value of type null;
* a keyword applies only to its own type (``pattern`` to strings, ``minimum`` to numbers, ...);
* the pattern is an unanchored search; bounds are inclusive unless marked exclusive;
* all keywords of one level are checked, one violation per broken keyword; all missing
  required keys give a single ``required`` violation;
* when any keyword fails at an object's level, its properties are not checked.  ``deep=True``
  keeps checking the properties that are present; only a non-object instance stops it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvet.functions.json import double_sql
from feedvet.operators.keywords import REFERENCE, refuse_unsupported, target
from feedvet.operators.keywords import nested as inner_schemas
from feedvet.operators.nested import Nested, quoted_numbers_sql
from feedvet.operators.parse import Members, barrier, expose_members
from feedvet.sources.documents import contract_document

# Error categories of the quality counters, in their reporting order.
CATEGORIES = ("TYPE_ERROR", "FIELD_MISSING", "VALUE_ERROR", "OTHER_VALIDATION")
# Keyword to category; any keyword not listed is OTHER_VALIDATION.
KEYWORD_CATEGORY = {
    "type": "TYPE_ERROR",
    "required": "FIELD_MISSING",
    "pattern": "VALUE_ERROR",
    "minimum": "VALUE_ERROR",
    "maximum": "VALUE_ERROR",
}
OTHER_CATEGORY = "OTHER_VALIDATION"

# Keywords about list elements, freely named keys and keys that call for others.  A contract with any of them is
# applied by :mod:`feedvet.operators.nested`; others are compiled to rules over a few members, which is faster.
NESTED_KEYWORDS = {"items", "additionalItems", "patternProperties", "dependencies"}

VIOLATION_TYPE = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("pointer", T.StringType()),
        T.StructField("schema_pointer", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("found", T.StringType()),
        T.StructField("bound", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Counter that keeps generated column names unique within a session.
_PREFIX_COUNTER = [0]

# Widest exact decimal used for bound comparisons.
EXACT = "decimal(38,18)"
_EXACT_LIMIT = Decimal(10) ** 20


def category_of(keyword: str) -> str:
    return KEYWORD_CATEGORY.get(keyword, OTHER_CATEGORY)


def classify(keyword: Column) -> Column:
    """Category column for a keyword column."""
    expr = F.when(F.lit(False), F.lit(None))
    for kw, cat in KEYWORD_CATEGORY.items():
        expr = expr.when(keyword == kw, cat)
    return expr.otherwise(OTHER_CATEGORY)


def sql_str(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Rule:
    """One check of a contract as SQL text: ``broken`` is true (never NULL) when a line breaks it.

    Rules are SQL expressions over the exposed member columns, so a whole contract becomes a
    handful of expressions sent to Spark at once instead of thousands of column calls.
    """

    keyword: str
    pointer: str
    schema_pointer: str
    broken: str
    expected: str
    found: str
    bound: str
    value: str

    @property
    def category(self) -> str:
        return category_of(self.keyword)

    def struct_sql(self) -> str:
        return (
            f"named_struct('keyword', {sql_str(self.keyword)}, 'category', {sql_str(self.category)}, "
            f"'pointer', {sql_str(self.pointer)}, 'schema_pointer', {sql_str(self.schema_pointer)}, "
            f"'expected', CAST({self.expected} AS STRING), 'found', CAST({self.found} AS STRING), "
            f"'bound', CAST({self.bound} AS DOUBLE), 'value', CAST({self.value} AS DOUBLE))"
        )


def _pointer_token(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def _any(conds: list[str]) -> str:
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def _exact_literal(number: Any) -> str | None:
    dec = Decimal(str(number))
    if abs(dec) >= _EXACT_LIMIT:
        return None
    return f"CAST({format(dec, 'f')} AS {EXACT})"


def _compared(approx: str, digits: str, op: str, bound: Any) -> str:
    """SQL text comparing a JSON number with a bound, exactly.

    Two numbers whose nearest doubles differ are in the order of these doubles.  Where the doubles are
    equal, the number is next to the bound, and decimals with all the places left beside the
    bound's own digits decide.
    """
    double, dec = _double_literal(bound), Decimal(str(bound))
    scale = 38 - max(1, dec.adjusted() + 1)
    if scale < 0:
        return f"{approx} {op} {double}"
    kind = f"DECIMAL(38,{scale})"
    exact = f"try_cast({digits} AS {kind}) {op} CAST('{format(dec, 'f')}' AS {kind})"
    return f"CASE WHEN {approx} <> {double} THEN {approx} {op} {double} ELSE coalesce({exact}, {approx} {op} {double}) END"


def _canonical(value: Any) -> str:
    """JSON text of an enum member in the form a parsed document prints it."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, (int, Decimal, float)):
        dec = Decimal(str(value))
        if dec == dec.to_integral_value():
            return str(int(dec))
        return format(dec.normalize(), "f")
    if isinstance(value, list):
        return "[" + ",".join(_canonical(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _canonical(value[k]) for k in sorted(value)) + "}"
    raise ValueError(f"unsupported enum member {value!r}")


def _double_literal(number: Any) -> str:
    return f"CAST({sql_str(repr(float(number)))} AS DOUBLE)"


class Contract:
    """A JSON Schema draft 4 document compiled to :class:`Rule` columns.

    Keywords that can't be applied raise when the contract is built, before any job runs.
    """

    def __init__(self, document: dict | str, deep: bool = False):
        self.document = contract_document(document)
        self.deep = deep
        refuse_unsupported(self.document)
        self.nested = self._is_nested(self.document)

    def _is_nested(self, schema: dict) -> bool:
        schema = self._resolve(schema)
        free = isinstance(schema.get("additionalProperties"), dict) and schema["additionalProperties"]
        return bool(free or NESTED_KEYWORDS & set(schema)) or any(
            self._is_nested(part) for key, part in inner_schemas(schema) if key != "definitions"
        )

    # -- loading ---------------------------------------------------------------------------
    def _resolve(self, schema: Any) -> Any:
        while isinstance(schema, dict) and REFERENCE in schema:
            schema = target(self.document, schema[REFERENCE])
        return schema

    # -- compiling -------------------------------------------------------------------------
    def paths(self) -> list[tuple[str, ...]]:
        """Every JSON member path the rules look at (the root is the empty path)."""
        found: list[tuple[str, ...]] = []

        def walk(schema, keys):
            schema = self._resolve(schema)
            if not isinstance(schema, dict):
                return
            if keys not in found:
                found.append(keys)
            for k in schema.get("required", []):
                if keys + (k,) not in found:
                    found.append(keys + (k,))
            for k, sub in schema.get("properties", {}).items():
                walk(sub, keys + (k,))
            for kw in ("allOf", "anyOf", "oneOf"):
                for sub in schema.get(kw, []):
                    walk(sub, keys)
            if "not" in schema:
                walk(schema["not"], keys)

        walk(self.document, ())
        return found

    def rules(self, members: Members) -> list[Rule]:
        """All rules over exposed members (see :func:`expose_members`); malformed lines break none.

        The rules of a nested level depend on whether its parent level passed; those gates
        are listed in :attr:`gates` by depth, for :func:`materialize` to compute once.
        """
        self.gates: list[list[tuple[str, str]]] = []
        _PREFIX_COUNTER[0] += 1
        self._gate_prefix = f"{members.prefix}g{_PREFIX_COUNTER[0]}_"
        root = members.value_sql(())
        return self._level(self.document, members, (), "", "", f"({root} IS NOT NULL)")

    def _gate(self, depth: int, expr: str) -> str:
        while len(self.gates) <= depth:
            self.gates.append([])
        name = f"{self._gate_prefix}{sum(len(g) for g in self.gates)}"
        self.gates[depth].append((name, expr))
        return f"`{name}`"

    def _level(self, schema, members, keys, pointer, spointer, gate) -> list[Rule]:
        schema = self._resolve(schema)
        if schema is True or schema == {}:
            return []
        inst = members.value_sql(keys)
        jt = members.type_sql(keys)
        here = f"({gate} AND {inst} IS NOT NULL)"
        null_double = "CAST(NULL AS DOUBLE)"
        own: list[Rule] = []

        def rule(keyword, broken, expected, found, bound=None, value=None):
            own.append(
                Rule(
                    keyword, pointer, spointer,
                    f"COALESCE({here} AND ({broken}), false)",
                    expected, found,
                    null_double if bound is None else _double_literal(bound),
                    null_double if value is None else value,
                )
            )

        if schema is False:
            rule("not", "true", sql_str("nothing"), jt)
            return own

        if "type" in schema:
            wanted = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
            allowed = set()
            for t in wanted:
                allowed |= {"integer", "number"} if t == "number" else {t}
            names = ", ".join(sql_str(t) for t in sorted(allowed))
            expected = json.dumps(wanted) if len(wanted) > 1 else wanted[0]
            rule("type", f"NOT ({jt} IN ({names}))", sql_str(expected), jt)

        text = f"CASE WHEN {jt} = 'string' THEN {members.text_sql(keys)} END"
        as_json = f"to_json({inst})"
        if "enum" in schema:
            values = schema["enum"]
            if all(isinstance(m, str) for m in values):
                match = f"({jt} = 'string' AND {text} IN ({', '.join(sql_str(m) for m in values)}))"
            else:
                match = f"({as_json} IN ({', '.join(sql_str(_canonical(m)) for m in values)}))"
            rule("enum", f"NOT {match}", sql_str(_canonical(values)), as_json)

        is_text = f"{jt} = 'string'"
        if "pattern" in schema:
            rule("pattern", f"{is_text} AND NOT ({text} RLIKE {sql_str(schema['pattern'])})",
                 sql_str(schema["pattern"]), text)
        for kw, op in (("minLength", "<"), ("maxLength", ">")):
            if kw in schema:
                n = int(schema[kw])
                length = f"char_length({text})"
                rule(kw, f"{is_text} AND {length} {op} {n}", sql_str(str(n)), length, n, f"CAST({length} AS DOUBLE)")

        is_num = f"{jt} IN ('integer', 'number')"
        exact = f"CASE WHEN {is_num} THEN try_cast({members.text_sql(keys)} AS {EXACT}) END"
        approx = f"CASE WHEN {is_num} THEN {double_sql(members.text_sql(keys), inst)} END"
        for kw, flag, below in (("minimum", "exclusiveMinimum", True), ("maximum", "exclusiveMaximum", False)):
            if kw not in schema:
                continue
            bound = schema[kw]
            strict = bool(schema.get(flag, False))
            op = ("<=" if strict else "<") if below else (">=" if strict else ">")
            broken = _compared(approx, members.text_sql(keys), op, bound)
            rule(kw, f"{is_num} AND ({broken})", sql_str(str(bound)), as_json, bound, approx)
        if "multipleOf" in schema:
            step = schema["multipleOf"]
            lit = _exact_literal(step)
            approx_off = f"{approx} % {_double_literal(step)} != 0"
            off = approx_off if lit is None else f"CASE WHEN {exact} IS NOT NULL THEN {exact} % {lit} != 0 ELSE {approx_off} END"
            rule("multipleOf", f"{is_num} AND ({off})", sql_str(str(step)), as_json, step, approx)

        is_obj = f"{jt} = 'object'"
        if "required" in schema:
            names = list(schema["required"])
            absent = [f"{members.value_sql(keys + (k,))} IS NULL" for k in names]
            listed = ", ".join(f"CASE WHEN {a} THEN {sql_str(k)} END" for a, k in zip(absent, names))
            found = f"to_json(array_compact(array({listed})))" if names else sql_str("[]")
            rule("required", f"{is_obj} AND {_any(absent)}", sql_str(json.dumps(names)), found)
        props = schema.get("properties", {})
        keys_of = f"map_keys(try_variant_get({inst}, '$', 'map<string,variant>'))"
        if schema.get("additionalProperties", True) is False:
            known = f"CAST(array({', '.join(sql_str(k) for k in props)}) AS ARRAY<STRING>)"
            extra = f"array_except({keys_of}, {known})"
            rule("additionalProperties", f"{is_obj} AND size({extra}) > 0", sql_str(json.dumps(sorted(props))),
                 f"to_json(array_sort({extra}))")
        for kw, op in (("minProperties", "<"), ("maxProperties", ">")):
            if kw in schema:
                n = int(schema[kw])
                count = f"size({keys_of})"
                rule(kw, f"{is_obj} AND {count} {op} {n}", sql_str(str(n)), count, n, f"CAST({count} AS DOUBLE)")

        items = f"try_variant_get({inst}, '$', 'array<variant>')"
        is_arr = f"{jt} = 'array'"
        for kw, op in (("minItems", "<"), ("maxItems", ">")):
            if kw in schema:
                n = int(schema[kw])
                rule(kw, f"{is_arr} AND size({items}) {op} {n}", sql_str(str(n)), f"size({items})", n,
                     f"CAST(size({items}) AS DOUBLE)")
        if schema.get("uniqueItems") is True:
            distinct = f"size(array_distinct(transform({items}, x -> to_json(x))))"
            rule("uniqueItems", f"{is_arr} AND {distinct} < size({items})", sql_str("true"), as_json)

        for kw in ("allOf", "anyOf", "oneOf"):
            if kw not in schema:
                continue
            passing = [
                f"CAST(NOT {_any([r.broken for r in self._branch(sub, members, keys, f'{spointer}/{kw}/{i}')])} AS INT)"
                for i, sub in enumerate(schema[kw])
            ]
            n_pass = "(" + " + ".join(passing) + ")"
            test = {"allOf": f"{n_pass} < {len(passing)}", "anyOf": f"{n_pass} = 0", "oneOf": f"{n_pass} != 1"}[kw]
            rule(kw, test, sql_str(str(len(passing))), f"CAST({n_pass} AS STRING)")
        if "not" in schema:
            inner = f"NOT {_any([r.broken for r in self._branch(schema['not'], members, keys, f'{spointer}/not')])}"
            rule("not", inner, sql_str("failure"), sql_str("success"))

        if not props:
            return own
        child_gate = f"{here} AND {is_obj}"
        if not self.deep:
            child_gate = f"{child_gate} AND NOT {_any([r.broken for r in own])}"
        child_gate = self._gate(len(keys), f"COALESCE({child_gate}, false)")
        children: list[Rule] = []
        for key, sub in props.items():
            children += self._level(
                sub, members, keys + (key,), f"{pointer}/{_pointer_token(key)}",
                f"{spointer}/properties/{_pointer_token(key)}", child_gate,
            )
        return own + children

    def _branch(self, schema, members, keys, spointer) -> list[Rule]:
        """Rules of a combinator branch, checked against the same instance."""
        pointer = "".join(f"/{_pointer_token(k)}" for k in keys)
        return self._level(schema, members, keys, pointer, spointer, f"({members.value_sql(keys)} IS NOT NULL)")


def _count_sql(rules: list[Rule]) -> str:
    if not rules:
        return "CAST(0 AS BIGINT)"
    return "CAST(" + " + ".join(f"CAST({r.broken} AS INT)" for r in rules) + " AS BIGINT)"


_EMPTY_VIOLATIONS = (
    "CAST(array() AS ARRAY<STRUCT<keyword: STRING, category: STRING, pointer: STRING, "
    "schema_pointer: STRING, expected: STRING, found: STRING, bound: DOUBLE, value: DOUBLE>>)"
)


def violations_sql(rules: list[Rule]) -> str:
    if not rules:
        return _EMPTY_VIOLATIONS
    parts = [f"CASE WHEN {r.broken} THEN array({r.struct_sql()}) ELSE {_EMPTY_VIOLATIONS} END" for r in rules]
    return f"concat({', '.join(parts)})" if len(parts) > 1 else parts[0]


def violations_column(rules: list[Rule]) -> Column:
    """Array of the violations of one line, in rule order; empty when it breaks nothing."""
    return F.expr(violations_sql(rules))


def _compiled(contract, deep: bool = False) -> Contract:
    return contract if isinstance(contract, Contract) else Contract(contract, deep=deep)


def with_members(
    df: DataFrame, compiled: Contract, doc: str, members: Members | None, extra=(), line: str | None = None
) -> tuple[DataFrame, Members]:
    """Expose the contract's member paths unless the caller already did."""
    if members is not None:
        return df, members
    _PREFIX_COUNTER[0] += 1
    return expose_members(
        df, list(compiled.paths()) + list(extra), doc, prefix=f"_m{_PREFIX_COUNTER[0]}_", line=line
    )


def materialize(df: DataFrame, compiled: Contract, rules: list[Rule], prefix: str) -> tuple[DataFrame, list[Rule]]:
    """Compute level gates, then every rule's verdict, once per row behind generators.

    Later expressions (status, counts, the violation array) then read boolean attributes,
    which keeps generated code small and evaluation linear in the number of rules.
    """
    for layer in compiled.gates:
        df = barrier(df, layer)
    names = [f"{prefix}b{i}" for i in range(len(rules))]
    df = barrier(df, [(n, r.broken) for r, n in zip(rules, names)])
    return df, [
        Rule(r.keyword, r.pointer, r.schema_pointer, f"`{n}`", r.expected, r.found, r.bound, r.value)
        for r, n in zip(rules, names)
    ]


def validate(
    df: DataFrame,
    contract: Contract | dict | str,
    doc: str = "doc",
    deep: bool = False,
    members: Members | None = None,
    line: str = "line",
) -> DataFrame:
    """Apply a whole contract to parsed documents.

    Adds ``violations`` (array of structs: keyword, category, pointer, schema_pointer, expected,
    found, bound, value), ``violation_count``, one count per error category
    (``type_error``, ``field_missing``, ``value_error``, ``other_validation``) and ``invalid``.
    Columns that a later step does not use are pruned by the optimizer, so counting-only
    jobs never build the violation array.  A contract about lists or freely named keys also reads the
    text in ``line``, as a parsed document doesn't keep how its numbers were written.
    """
    compiled = _compiled(contract, deep)
    if compiled.nested:
        return _validate_nested(df, compiled, doc, line)
    df, members = with_members(df, compiled, doc, members)
    df, rules = materialize(df, compiled, compiled.rules(members), members.prefix)
    by_cat = {c: [r for r in rules if r.category == c] for c in CATEGORIES}
    return df.selectExpr(
        "*",
        f"{violations_sql(rules)} AS violations",
        f"{_count_sql(rules)} AS violation_count",
        f"{_count_sql(by_cat['TYPE_ERROR'])} AS type_error",
        f"{_count_sql(by_cat['FIELD_MISSING'])} AS field_missing",
        f"{_count_sql(by_cat['VALUE_ERROR'])} AS value_error",
        f"{_count_sql(by_cat['OTHER_VALIDATION'])} AS other_validation",
        f"{_any([r.broken for r in rules])} AS invalid",
    )


def _validate_nested(df: DataFrame, compiled: Contract, doc: str, line: str) -> DataFrame:
    """:func:`validate` for contracts about values at any depth."""
    root = f"_n{_PREFIX_COUNTER[0]}"
    _PREFIX_COUNTER[0] += 1
    df = barrier(df, [(root, f"IF(`{doc}` IS NULL, NULL, try_parse_json({quoted_numbers_sql(f'`{line}`')}))")])
    found = Nested(compiled.document, compiled.deep, category_of).violations(compiled.document, f"`{root}`", "''")
    df = barrier(df, [("violations", f"IF(`{root}` IS NULL, {_EMPTY_VIOLATIONS}, {found})")]).drop(root)
    counts = {c.lower(): f"CAST(size(filter(violations, v -> v.category = '{c}')) AS BIGINT)" for c in CATEGORIES}
    return df.selectExpr(
        "*", "CAST(size(violations) AS BIGINT) AS violation_count", *[f"{n} AS {name}" for name, n in counts.items()], "size(violations) > 0 AS invalid"
    )


def _only(df: DataFrame, contract, test: str, doc: str, line: str) -> DataFrame:
    """Add ``violations``: those of a contract for which a test on ``v`` holds."""
    compiled = _compiled(contract)
    checked = _validate_nested(df, compiled, doc, line)
    return checked.select(*[F.col(c) for c in df.columns], F.expr(f"filter(violations, v -> {test})").alias("violations"))


def check_required(df: DataFrame, contract, doc: str = "doc", line: str = "line") -> DataFrame:
    """Violations of ``required`` only: lines whose object lacks a required key."""
    return _only(df, contract, "v.keyword = 'required'", doc, line)


def check_type(df: DataFrame, contract, doc: str = "doc", line: str = "line") -> DataFrame:
    """Violations of ``type`` only, with no coercion."""
    return _only(df, contract, "v.keyword = 'type'", doc, line)


def check_pattern(df: DataFrame, contract, doc: str = "doc", line: str = "line") -> DataFrame:
    """Violations of ``pattern`` only (unanchored search, strings only)."""
    return _only(df, contract, "v.keyword = 'pattern'", doc, line)


def check_range(df: DataFrame, contract, doc: str = "doc", line: str = "line") -> DataFrame:
    """Violations of ``minimum`` and ``maximum`` (inclusive unless exclusive), numbers only."""
    return _only(df, contract, "v.keyword IN ('minimum', 'maximum')", doc, line)


def check_constraints(df: DataFrame, contract, doc: str = "doc", line: str = "line") -> DataFrame:
    """Violations of every keyword outside the five core ones (enum, lengths, multipleOf, list keywords, ...)."""
    return _only(df, contract, f"v.category = '{OTHER_CATEGORY}'", doc, line)
