"""A plain-Python, line-at-a-time model of feed checking, used only as a test oracle.

It follows the same written rules as the library but shares none of its code: the standard
``json`` module finds the first value of a line, and each draft 4 keyword is checked directly
on Python values.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

_WS = " \t\r\n"
_DECODER = json.JSONDecoder(
    parse_float=Decimal,
    parse_int=int,
    parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)),
    object_pairs_hook=lambda pairs: dict(pairs),
)


class Missing:
    pass


MISSING = Missing()


def parse(line: str):
    """(ok, value): the first JSON value of the line, after JSON white space."""
    text = line.lstrip(_WS)
    if not text:
        return False, None
    try:
        value, end = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return False, None
    # A root-level number must not run into letters or digits (e.g. "7x" or "01").
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        rest = text[end:]
        if rest and rest[0] not in _WS:
            return False, None
    return True, value


def json_type(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, int):
        return "integer"
    return "number"


def _is_num(value) -> bool:
    return json_type(value) in ("integer", "number")


def check(schema: dict, inst, pointer: str = "", deep: bool = False) -> list[tuple[str, str]]:
    """Violations as (keyword, instance pointer)."""
    out: list[tuple[str, str]] = []
    jt = json_type(inst)
    if "type" in schema:
        allowed = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        ok = jt in allowed or (jt == "integer" and "number" in allowed)
        if not ok:
            out.append(("type", pointer))
    if "enum" in schema:
        if not any(json_type(m) == jt and m == inst for m in schema["enum"]):
            out.append(("enum", pointer))
    if jt == "string":
        if "pattern" in schema and not re.search(schema["pattern"], inst, flags=re.ASCII):
            out.append(("pattern", pointer))
        if "minLength" in schema and len(inst) < schema["minLength"]:
            out.append(("minLength", pointer))
        if "maxLength" in schema and len(inst) > schema["maxLength"]:
            out.append(("maxLength", pointer))
    if _is_num(inst):
        v = Decimal(inst) if isinstance(inst, int) else inst
        if "minimum" in schema and v < Decimal(str(schema["minimum"])):
            out.append(("minimum", pointer))
        if "maximum" in schema and v > Decimal(str(schema["maximum"])):
            out.append(("maximum", pointer))
        if "multipleOf" in schema and v % Decimal(str(schema["multipleOf"])) != 0:
            out.append(("multipleOf", pointer))
    if jt == "object":
        if "required" in schema and any(k not in inst for k in schema["required"]):
            out.append(("required", pointer))
        props = schema.get("properties", {})
        if schema.get("additionalProperties", True) is False and any(k not in props for k in inst):
            out.append(("additionalProperties", pointer))
        if out and not deep:
            return out
        for key, sub in props.items():
            if key in inst:
                out += check(sub, inst[key], f"{pointer}/{key}", deep)
    return out


CATEGORY = {"type": "TYPE_ERROR", "required": "FIELD_MISSING", "pattern": "VALUE_ERROR",
            "minimum": "VALUE_ERROR", "maximum": "VALUE_ERROR"}


def category(keyword: str) -> str:
    return CATEGORY.get(keyword, "OTHER_VALIDATION")


def convert(doc) -> tuple[dict | None, str | None]:
    """The five-field record, or the first failing field."""
    if not isinstance(doc, dict):
        return None, "id"
    rec = {}
    for name, kind in (("id", "string"), ("year", "int"), ("month", "int"), ("day", "int"), ("value", "float")):
        v = doc.get(name, MISSING)
        jt = json_type(v) if v is not MISSING else None
        if kind == "string":
            if jt != "string":
                return None, name
            rec[name] = v
        elif kind == "int":
            if jt != "integer" or not (-(2**31) <= v < 2**31):
                return None, name
            rec[name] = v
        else:
            if jt not in ("integer", "number"):
                return None, name
            rec[name] = float(v)
    return rec, None


def status_of(line: str, schema: dict, deep: bool = False):
    """(status, violations, record, failed field)."""
    ok, doc = parse(line)
    if not ok:
        return "malformed", [], None, None
    violations = check(schema, doc, "", deep)
    if violations:
        return "invalid", violations, None, None
    rec, field = convert(doc)
    if rec is None:
        return "failed", [], None, field
    return "valid", [], rec, None


def float32(x: float) -> float:
    import struct

    if math.isinf(x):
        return x
    return struct.unpack("f", struct.pack("f", x))[0]
