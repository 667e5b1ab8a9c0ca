"""Finding licenses in texts, by ordered signature rules.

Everything is one narrow pass of built-in functions.  Texts without any word that signatures need
are only counted; on the others, the rules whose keyword is there are matched.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.llm.license_rules import Rule, rules
from feedvet.llm.line_dedup import LOWER, UPPER

# Characters are listed one by one, as Java then looks them up in one table; ranges take ten times as long.
BETWEEN_WORDS = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
#: Phrases that always count, whatever other rules say about the place.
PHRASES = {"apache": "apache license", "gpl": "general public license", "mit": "mit license"}
#: Every signature holds one of these.  They are single words, as any signs and line ends can stand between two.
GATE = (
    "licen", "spdx", "cc", "creative", "unencumbered", "permission", "redistribut", "endorse", "warranty", "rights", "bsd",
)
MARK = "\x01"


def word_text(text: Column) -> Column:
    """The words of a text in lower case, with one space before, between and after them."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), f"[{BETWEEN_WORDS}]+", " ")
    return F.translate(spaced, UPPER, LOWER)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Where a pattern matches whole words: an array of first word and word after the last."""
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )("), pattern, F.lit(")(?= )")), F.lit(f"{MARK}$1{MARK}"))
    start = F.expr("named_struct('at', -1, 'inside', false, 'found', cast(array() as array<struct<start: int, end: int>>))")

    def step(state: Column, piece: Column) -> Column:
        at = state["at"] + _spaces(piece)
        place = F.struct(state["at"].alias("start"), (at + 1).alias("end"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(place))).otherwise(state["found"])
        return F.struct(at.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    return F.aggregate(F.split(marked, MARK), start, step, lambda state: state["found"])


def _labelled_starts(words: Column, label: str, phrase: str) -> Column:
    places = _places(words, F.lit(phrase))
    return F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(label).alias("label")))


def _literal(table: list[Rule]) -> str:
    """SQL text of an array of rules; one text costs the driver far less than thousands of columns."""
    rows = (
        f"struct('{r.label}' AS label, r'{r.pattern}' AS pattern, {r.priority} AS priority, {r.confidence}D AS confidence)"
        for r in table
    )
    return f"array({', '.join(rows)})"


def _unsuppressed(found: Column) -> Column:
    """Leave out what lies within another find of the same or a higher priority.

    Finds come ordered by start, the longer first, so whatever holds a find comes before it.
    ``reach`` has, for each priority, how far the finds of that priority or above go.
    """
    start = F.expr(
        "named_struct('reach', array(0, 0, 0, 0), 'kept', cast(array() as "
        "array<struct<start: int, before_end: int, before_priority: int, label: string, confidence: double>>))"
    )

    def step(state: Column, find: Column) -> Column:
        end, priority = -find["before_end"], -find["before_priority"]
        inside = F.get(state["reach"], priority) >= end
        reach = F.transform(state["reach"], lambda r, i: F.when(i <= priority, F.greatest(r, end)).otherwise(r))
        kept = F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(find)))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    return F.aggregate(found, start, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licenses named, granted or tagged in each document.

    Returns per row of ``docs``: ``doc_id``; ``n_words``; ``phrases``, the places of the plain phrases;
    ``licenses``, the places that signatures found and that no other one holds, with label, first word,
    word after the last and confidence.  Null and empty texts have no words and no finds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.lower("text")
    gate = reduce(or_, (F.contains(lower, F.lit(part)) for part in GATE))
    gated = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.regexp_count("text", F.lit(f"[^{BETWEEN_WORDS}]+")).cast("long").alias("n_words"),
        F.when(gate, word_text(F.col("text"))).alias("words"),
    )
    words = F.col("words")
    phrases = F.concat(*(_labelled_starts(words, label, phrase) for label, phrase in PHRASES.items()))
    table = rules()
    none = "cast(array() AS array<struct<label: string, pattern: string, priority: int, confidence: double>>)"
    by_keyword = ", ".join(
        f"if(contains(words, '{keyword}'), {_literal([r for r in table if r.keyword == keyword])}, {none})"
        for keyword in sorted({r.keyword for r in table})
    )
    finds = F.flatten(F.transform(
        F.col("rules"),
        lambda rule: F.transform(
            _places(words, rule["pattern"]),
            lambda p: F.struct(
                p["start"].alias("start"),
                (-p["end"]).alias("before_end"),
                (-rule["priority"]).alias("before_priority"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        ),
    ))
    found = gated.withColumn("rules", F.expr(f"if(words IS NULL, NULL, flatten(array({by_keyword})))")).select(
        "doc_id",
        "n_words",
        F.when(words.isNotNull(), phrases).alias("phrases"),
        F.when(words.isNotNull(), _unsuppressed(F.array_sort(finds))).alias("finds"),
    )
    licenses = F.transform("finds", lambda f: F.struct(
        f["label"].alias("label"), f["start"].alias("start"), (-f["before_end"]).alias("end"), f["confidence"].alias("confidence")
    ))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("phrases", F.array().cast("array<struct<start: int, label: string>>")).alias("phrases"),
        F.coalesce(licenses, F.array().cast("array<struct<label: string, start: int, end: int, confidence: double>>")).alias("licenses"),
    )
