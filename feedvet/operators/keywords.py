"""Which keywords a contract uses, and whether a run can apply them.

The walk visits every schema that a JSON Schema draft 4 document nests.  Runs refuse a contract by the same
walk that reports on it, before any output is touched.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from typing import Any, NamedTuple

NUMBER = (int, float, Decimal)
# Validation keywords with the Python types their values may have once the document is read.
VALIDATION = {
    "type": (str, list), "enum": (list,),
    "pattern": (str,), "minLength": (int,), "maxLength": (int,),
    "minimum": NUMBER, "maximum": NUMBER, "exclusiveMinimum": (bool,), "exclusiveMaximum": (bool,), "multipleOf": NUMBER,
    "required": (list,), "minProperties": (int,), "maxProperties": (int,), "dependencies": (dict,),
    "properties": (dict,), "patternProperties": (dict,), "additionalProperties": (bool, dict),
    "items": (dict, list), "additionalItems": (bool, dict), "minItems": (int,), "maxItems": (int,), "uniqueItems": (bool,),
    "allOf": (list,), "anyOf": (list,), "oneOf": (list,), "not": (dict,),
}
# Keywords that only describe a schema; any value may be a default.
DESCRIPTION = {"$schema": (str,), "id": (str,), "title": (str,), "description": (str,), "default": None, "definitions": (dict,)}
REFERENCE = "$ref"
# Where schemas are nested: alone, in a list or under names.
ALONE = ("additionalProperties", "additionalItems", "not", "items")
LISTED = ("allOf", "anyOf", "oneOf", "items")
NAMED = ("properties", "patternProperties", "definitions", "dependencies")


class Keyword(NamedTuple):
    """A keyword of a contract, in how many of its schemas it stands, and whether each of them can be applied."""

    name: str
    uses: int
    supported: bool


def nested(schema: dict) -> Iterator[tuple[str, Any]]:
    """The values directly inside a schema that draft 4 takes for schemas, each with its keyword; keys beside a reference are ignored."""
    if REFERENCE in schema:
        return
    for key, value in schema.items():
        if key in NAMED and isinstance(value, dict):
            yield from ((key, part) for part in value.values() if not (key == "dependencies" and isinstance(part, list)))
        elif key in LISTED and isinstance(value, list):
            yield from ((key, part) for part in value)
        elif key in ALONE and not isinstance(value, bool):
            yield key, value


def target(document: dict, reference: Any) -> dict | None:
    """The schema that a reference points to, or None if there is none in this document."""
    if not isinstance(reference, str) or not reference.startswith("#"):
        return None
    place: Any = document
    for token in reference[1:].split("/")[1:]:
        token = token.replace("~1", "/").replace("~0", "~")
        if isinstance(place, dict) and token in place:
            place = place[token]
        elif isinstance(place, list) and token.isdecimal() and int(token) < len(place):
            place = place[int(token)]
        else:
            return None
    return place if isinstance(place, dict) and reference[1:2] in ("", "/") else None


def _returns(document: dict, schema: dict) -> bool:
    """Whether following a schema's reference leads back to that schema."""
    waiting, seen = [target(document, schema[REFERENCE])], set()
    while waiting:
        at = waiting.pop()
        if at is schema:
            return True
        if isinstance(at, dict) and id(at) not in seen:
            seen.add(id(at))
            waiting += [target(document, at[REFERENCE])] if REFERENCE in at else [part for _, part in nested(at)]
    return False


def _supported(document: dict, schema: dict, key: str) -> bool:
    value = schema[key]
    if key == REFERENCE:
        return target(document, value) is not None and not _returns(document, schema)
    kinds = VALIDATION.get(key, DESCRIPTION.get(key, ()))
    fits = kinds is None or (isinstance(value, kinds) and (bool in kinds or not isinstance(value, bool)))
    return fits and all(isinstance(part, dict) for name, part in nested(schema) if name == key)


def keywords(document: dict) -> list[Keyword]:
    """Every keyword of a contract, by name."""
    found: dict[str, list[bool]] = {}
    waiting: list[Any] = [document]
    while waiting:
        schema = waiting.pop()
        if isinstance(schema, dict):
            for key in [REFERENCE] if REFERENCE in schema else schema:
                found.setdefault(key, []).append(_supported(document, schema, key))
            waiting += [part for _, part in nested(schema)]
    return [Keyword(key, len(uses), all(uses)) for key, uses in sorted(found.items())]


def refuse_unsupported(document: dict) -> None:
    """Raise if a contract has a keyword that can't be applied."""
    unsupported = [k.name for k in keywords(document) if not k.supported]
    if unsupported:
        raise ValueError(f"a contract has keywords that are unknown, misused or refer elsewhere or back: {unsupported}")


def document_keywords(body: str) -> list[tuple[str | None, int, bool]]:
    """:func:`keywords` of a contract as delivered; one unsupported entry without a name if it is no JSON object."""
    try:
        document = json.loads(body, parse_float=Decimal)
    except ValueError:
        document = None
    return [tuple(k) for k in keywords(document)] if isinstance(document, dict) else [(None, 0, False)]
