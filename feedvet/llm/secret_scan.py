"""Finding passwords, keys and tokens in texts, source code and configuration.

Fixed patterns catch keys by their form.  Besides, assignments are read as pairs of a name and a
literal, whatever the language: ``name = "x"``, ``"name": "x"``, ``NAME := x``, ``name => 'x'``,
``name: Type = "x"``.  A literal that reaches a sensitive name counts, also by way of other names (``a = "x"`` and
later ``password = a``).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"=>|:=|[:=](?![=/])")
_NAME_BEFORE = re.compile(r"([A-Za-z_$][\w$.-]*)[\"'\]]?[ \t]*\Z", re.ASCII)
_TYPE_NAME = r"(?>\"[^\"\n]*\"|'[^'\n]*'|(?:[A-Za-z_][\w.]*+(?:::[\w.]++)*+(?:[\[<][^\n=]{0,200}[\]>])?|\[[^\n=]{0,200}\])[?!]?)"
#: What follows the colon of a declaration with a type, up to its equals sign.  Without a space before that sign, only
#: a quoted literal tells it from a value that holds one (``token: YWJjZGVmZ2g=``).
_TYPE = re.compile(
    r"[ \t]*+(?:[&*]|'\w+[ \t]+|(?:mut|dyn|const)[ \t]+)*+" + _TYPE_NAME + r"(?:[ \t]*+[|&][ \t]*+" + _TYPE_NAME + ")*+"
    r"(?:[ \t]++=(?![=>~])(?=[ \t]*[^\s#])|=(?=[ \t]*\w?[\"'`]))"
)
_QUOTED = re.compile(r"\"([^\"\n]*)\"|'([^'\n]*)'|`([^`\n]*)`")
_BARE = re.compile(r"[^\s\"'`,;(){}\[\]+]+")
_BLANKS = re.compile(r"[ \t]*")
_IDENTIFIER = re.compile(r"[$]?\{?([A-Za-z_][\w.]*)\}?", re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
_PLACEHOLDER = re.compile(r"(?i)(?=x{4}|\*{3}|\.{3}|example|change.?me|your.|placeholder|dummy|<[^<>\n]*>|none|null|true|false)")

#: How strongly a part of a name points to a secret, and parts that speak against one.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "auth": 0.6, "bearer": 0.8, "key": 0.5, "private": 0.5,
    "signing": 0.5, "encryption": 0.5, "access": 0.4, "api": 0.4,
}
HARMLESS = {"public", "length", "size", "count", "max", "min", "name", "url", "uri", "path", "file", "type", "field", "id", "hint", "policy"}


def name_weight(name: str) -> float:
    """0 to 1: how likely a name holds a secret.  Weak parts add up (``private_key``, ``api_access``)."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name.rpartition(".")[2])]
    if not parts or parts[-1] in HARMLESS or "public" in parts:
        return 0.0
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def literal_weights(text: str, spans: Iterable[tuple[int, int]]) -> dict[tuple[int, int], float]:
    """0 to 1 for each span: how much it looks like a secret, by its length and the variety of its characters.

    Spans with the same end are counted together from the right, so each character is read once.
    """
    weights = {}
    for end, group in groupby(sorted(set(spans), key=lambda s: (s[1], -s[0])), key=lambda s: s[1]):
        starts = [start for start, _ in group]
        low = starts[-1]
        whole = text[low:end]
        harmless = low + max((m.start() for m in _PLACEHOLDER.finditer(whole)), default=-1)
        harmless = max(harmless, low + whole.rfind(" "))
        counts: Counter[str] = Counter()
        total, right = 0.0, end  # total: the sum of c * log2(c) over the counts
        for start in starts:
            for character, more in Counter(text[start:right]).items():
                c = counts[character]
                counts[character] = c + more
                total += (c + more) * math.log2(c + more) - (c * math.log2(c) if c else 0.0)
            right, n = start, end - start
            if n < 6 or start <= harmless:
                weights[start, end] = 0.0
            else:
                weights[start, end] = min(1.0, (math.log2(n) - total / n) / 3.0) * min(1.0, 0.6 + n / 40)
    return weights


class _Value:
    """What a name holds: literals, and values of other names, which are shared and never copied."""

    def __init__(self):
        self.literals: list[tuple[int, int]] = []
        self.others: list[_Value] = []
        self.weight = 0.0  # of the most sensitive name that it reaches


def assigned_literals(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly, joined by ``+`` or through constants.

    Takes time in proportion to the text: unbroken strings with many signs are read once.
    """
    known: dict[str, _Value] = {}
    declared: dict[int, str] = {}  # names before a colon and a type, by the place of the equals sign
    reached: dict[tuple[int, int], float] = {}
    bare_end = 0  # end of the last unquoted string, which can hold further assignments
    operators = list(_OPERATOR.finditer(text))
    signs = [operator.start() for operator in operators] + [len(text)]
    for operator in operators:
        name = _NAME_BEFORE.search(text, max(0, operator.start() - 80), operator.start())
        if name and operator[0] == ":" and (kind := _TYPE.match(text, operator.end())):
            declared[kind.end() - 1] = name[1]
            continue
        owner = declared.get(operator.start())
        names = [n for n in (owner, name and name[1]) if n]
        if not names:
            continue
        value = _Value()
        at = operator.end()
        while True:
            at = _BLANKS.match(text, at).end()
            if quoted := _QUOTED.match(text, at):
                value.literals.append(quoted.span(quoted.lastindex))
                at, last = quoted.end(), False
            else:
                if at >= bare_end or not _BARE.match(text, at, at + 1):
                    if not (bare := _BARE.match(text, at)):
                        break
                    bare_end = bare.end()
                word = _IDENTIFIER.match(text, at, bare_end)
                whole = word and word.end() == bare_end
                if whole and word[1] in known:
                    value.others.append(known[word[1]])
                else:
                    value.literals.append((at, bare_end))
                # An assignment inside ends the sum: what follows belongs to it.
                at, last = bare_end, not whole and signs[bisect_left(signs, at)] < bare_end
            at = _BLANKS.match(text, at).end()
            if last or text[at : at + 1] != "+":
                break
            at += 1
        if not value.literals and not value.others:
            continue
        # With a space before the equals sign, the word there is a type; without, it can be a name (``run: KEY="x"``).
        typed = owner and text[operator.start() - 1] in " \t"
        known.update(dict.fromkeys(names[:1] if typed else names, value))
        weight, values = max(map(name_weight, names)), [value]
        while values:
            if (value := values.pop()).weight < weight:
                value.weight = weight
                values += value.others
                for span in value.literals:
                    reached[span] = max(weight, reached.get(span, 0.0))
    weights = literal_weights(text, reached)
    return sorted(span for span, weight in reached.items() if weight * weights[span] >= threshold)


def find_spans(text: str) -> list[dict]:
    """All finds in a text, ordered by start and kind; offsets are code points, the end is exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in assigned_literals(text)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for each row of ``docs``; null and empty texts have no spans.

    Repeated rows are each scanned.  A text is scanned whole, in time that grows with its length.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(column: pa.Array) -> pa.Array:
        return pa.array((find_spans(text.as_py() or "") for text in column), _SPANS)

    return docs.select("doc_id", spans("text").alias("spans"))
