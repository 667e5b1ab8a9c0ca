"""Corpus operators against plain versions of their rules, on small made-up tables with odd rows."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedvet.llm import (
    components,
    decontaminate,
    hidden_states,
    jaccard_join,
    language,
    language_model,
    license_rules,
    licenses,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    topk_search,
)
from tests.llm import brute_force

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int, n_dropped int, node string, size string, copies int"


def table(spark, rows):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, lang, s, 1, 2, "x", "y", 3) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, exact copies, shared lines, null and empty values and a long text."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = []
    for i in range(40):
        own = r.choices(vocabulary, k=r.choice([3, 40, 90]))
        out.append(" ".join(own))
        if i % 4 == 0:
            own[len(own) // 2] = "edited"
            out.append(" ".join(own).upper())
        if i % 10 == 0:
            out.append(out[-1])
        if i % 3 == 0:
            out[-1] += "\n  This line stands in many documents \nshort\n"
    out += [None, "", " \n\t", "one", "one", "word " * 30_000]
    return [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "c")[i % 4]) for i, t in enumerate(out)]


def test_similar_documents(spark, rows):
    texts = {i: t for i, t, *_ in rows}
    for size, part, whole in ((3, 9, 10), (5, 4, 5)):
        got = {r["doc_id"]: r for r in jaccard_join.link_similar(table(spark, rows), size, part, whole).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == brute_force.groups(texts, size, part, whole)
        assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(brute_force.shingles(t, size)) for i, t in texts.items()}


def test_similar_documents_of_many_words(spark):
    """Made-up long texts: near copies link, also across the size from which counts are kept; shared halves don't."""
    r = random.Random(8)
    texts = {}
    for i, n in enumerate((1030, 1030, 6000, 6000, 12_000)):
        words = [f"w{r.randrange(10**6)}" for _ in range(n)]
        texts[10 * i] = " ".join(words)
        texts[10 * i + 1] = " ".join(words[: n - 10] + ["changed"])
        texts[10 * i + 2] = " ".join(words[: n // 2] + [f"x{r.randrange(10**6)}" for _ in range(n // 2)])
    for size, part, whole in ((3, 9, 10), (5, 4, 5)):
        got = jaccard_join.link_similar(table(spark, [(i, t, None, None) for i, t in texts.items()]), size, part, whole).collect()
        assert {x["doc_id"]: x["component_id"] for x in got} == brute_force.groups(texts, size, part, whole)
        assert {i - i % 10 for i in texts} == {x["component_id"] for x in got if x["doc_id"] % 10 < 2}


def test_shared_lines(spark, rows):
    got = line_dedup.drop_shared_lines(table(spark, rows), 20, 3)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == brute_force.without_shared_lines({i: t for i, t, *_ in rows}, 20, 3)


def test_mix_comes_near_targets_and_repeats(spark, rows):
    docs = table(spark, rows)

    def weigh(sources):
        return mixing.repeating_weights(sources, (5, 2, 1))

    mixed = mixing.mix(docs, weigh)
    got = mixed.toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 2).all()
    by_source = got.assign(taken=got["size"] * got.copies, source=got.source.fillna("~")).groupby("source")
    sums = by_source.agg(taken=("taken", "sum"), target=("target", "first"), largest=("size", "max"))
    assert ((sums.taken - sums.target).abs() <= sums.largest / 2 + 1).all()
    assert sums.target.sum() == pytest.approx(1.5 * got["size"].sum())
    again = mixing.mix(docs, weigh).toPandas()
    assert dict(zip(got.doc_id, got.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    taken = mixing.take(docs, mixed)
    assert taken.columns == docs.columns and taken.count() == got.copies.sum()


def test_secrets_reach_sensitive_names():
    # Made-up credentials.
    text = 'a = "x8Kq29fLmz01"\ndb.password = a\nkey_length = "abcdef123456"\nsecret := "changeme"'
    assert [text[a:b] for a, b in secret_scan.assigned_literals(text)] == ["x8Kq29fLmz01"]
    spans = secret_scan.find_spans("é PassWord: 'hunter22' paſſword=abcdefgh AKIA" + "B" * 16)
    assert [(s["kind"], s["start"]) for s in spans if s["kind"] != "literal"] == [("assign", 2), ("access", 41)]


def test_secrets_in_declarations_with_types():
    # Made-up credentials.
    secret = "x8Kq29fLmz01"
    for declaration in (
        'password: str = "{}"', 'passphrase: String = "{}"', 'val password: String? = "{}"', 'password:string="{}"',
        "const PASSWORD: &'static str = \"{}\";", "password: Optional[List[str]] = '{}'", 'let token: string | null = "{}"',
        'f(user: str, password: str = "{}", n: int = 3)', 'run: PASSWORD="{}"', "password: {}",
    ):
        text = declaration.format(secret)
        assert [text[a:b] for a, b in secret_scan.assigned_literals(text)] == [secret], declaration
    assert secret_scan.assigned_literals('city: str = "x8Kq29fLmz01"\ndef f(password: str): pass') == []
    text = "token: eDhLcTI5ZkxtejAx= # padded"
    assert [text[a:b] for a, b in secret_scan.assigned_literals(text)] == ["eDhLcTI5ZkxtejAx="]


def spelled_out(pattern):
    """Texts that a signature matches: every choice it gives, without its optional parts."""
    pattern = re.sub(r"\[(.).*?\]\+?", r"\1", re.sub(r"[^()]\?", "", pattern))
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return [pattern]
    parts = [""] if group[2] else group[1].split("|")
    return [text for part in parts for text in spelled_out(pattern[: group.start()] + part + pattern[group.end() :])]


def test_secrets_in_long_unbroken_texts():
    # Made-up literals; each text would take hours if every sign read the rest of it again.
    secret = "x8Kq29fLmz01"
    for unit in ("a=1&", "a:1:", 's = s + "x"\n', "a=b + ", "<a=", "a::b="):
        text = unit * (1_000_000 // len(unit)) + f'\npassword = "{secret}"'
        began = time.monotonic()
        assert [text[a:b] for a, b in secret_scan.assigned_literals(text)][-1] == secret, unit
        assert time.monotonic() - began < 60, unit


def test_secrets_joined_through_shared_constants():
    # Made-up literals.
    text = 'a = "x8Kq29fLmz01"\nb = a + "Qw7Zr4Tn9Lp2"\na = "harmless words"\ntoken = b'
    assert [text[a:b] for a, b in secret_scan.assigned_literals(text)] == ["x8Kq29fLmz01", "Qw7Zr4Tn9Lp2"]


def test_every_license_signature_is_reached():
    for rule in license_rules.rules():
        for text in spelled_out(rule.pattern):
            assert re.fullmatch(rule.pattern, text) and rule.keyword in text, (rule, text)
            assert any(part in text.replace(" ", "\n") for part in licenses.GATE), text


def test_licenses_by_other_names_and_across_lines(spark):
    texts = ["Licensed under the Expat License", "X11 license", "This is free and unencumbered software released into the public\ndomain."]
    found = licenses.find_licenses(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [[f["label"] for f in r["licenses"]] for r in found] == [["MIT"], ["MIT"], ["Unlicense"]]


def test_licenses_keep_their_versions(spark):
    texts = {
        "European Union Public Licence 1.1": "EUPL-1.1", "Mozilla Public License 1.0": "MPL-1.0", "Mozilla Public License": "MPL",
        "GNU Library General Public License, version 2.0": "LGPL-2.0", "the LGPL: Lesser General Public License v2.1": "LGPL-2.1",
        "released under the Eclipse Public License 2": "EPL-2.0", "SPDX-License-Identifier: MPL-1.1": "MPL-1.1",
    }
    found = licenses.find_licenses(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [[f["label"] for f in r["licenses"]] for r in found] == [[label] for label in texts.values()]


def test_licenses_and_suppression(spark):
    text = "Licensed under the Apache License, Version 2.0.\nMIT-license GNU General Public License v3; SPDX-License-Identifier: MIT"
    found = licenses.find_licenses(table(spark, [(1, text, None, None), (2, None, None, None)])).orderBy("doc_id").collect()
    assert [(p["label"], p["start"]) for p in sorted(found[0]["phrases"], key=lambda p: p["start"])] == [("apache", 3), ("mit", 8), ("gpl", 11)]
    assert [f["label"] for f in found[0]["licenses"]] == ["Apache-2.0", "MIT", "GPL-3.0", "MIT"]
    assert found[1]["n_words"] == 0 and found[1]["licenses"] == []


def test_alignment_finds_edited_items(spark):
    item = " ".join(f"term{i}" for i in range(30))
    edited = item.replace("term12 ", "").replace("term20", "other").upper()
    docs = table(spark, [(1, f"before {edited} after", None, None), (2, "term1 term2 nothing else here", None, None), (3, None, None, None)])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = {r["doc_id"]: r["leaks"] for r in decontaminate.find_leaks(docs, benchmark).select("doc.doc_id", "leaks").collect()}
    assert [leak["item_id"] for leak in found[1]] == [7] and found[1][0]["first"] == 1 and found[1][0]["last"] == 30
    assert found[2] == [] and found[3] == []


def leaks(items, texts):
    """Ids of the items found in each text, looked up without a session."""
    table = pa.table({"item_id": pa.array(range(len(items)), pa.int64()), "text": items})
    part = decontaminate._Items(table, 0.6)
    part.look_up_rarest(np.ones(len(part.vocabulary), np.int64))
    return [[leak[0] for leak in found] for found in part.matches(decontaminate._plain(pa.array(texts)))]


def test_evenly_edited_items_are_found():
    """Copies with every fifth word replaced, and with a word added after every second, in made-up surroundings."""
    for size in (6, 15, 38, 59):
        item = [f"term{i}" for i in range(size)]
        replaced = [w if i % 5 != 4 else "other" for i, w in enumerate(item)]
        widened = [w for i in range(0, size, 2) for w in (*item[i : i + 2], "more")]
        texts = [" ".join(["before"] * 50 + copy + ["after"] * 50) for copy in (item, replaced, widened, item[: size // 2])]
        assert leaks([" ".join(item)], texts) == [[0], [0], [0], []]


def test_short_items_are_found_in_longer_texts():
    around = "some words " * 30
    items = ["blue", "blue whale", "largest animal alive today"]
    assert leaks(items, [f"{around}the largest animal, alive today: {around}", f"{around}Blue whale {around}", around]) == [[2], [0, 1], []]


def test_items_of_common_words_are_found(spark):
    """An item whose words make up nearly the whole corpus."""
    texts = ["to be or not to be that is it", *["be that or it is not to " * 3000] * 3]
    benchmark = spark.createDataFrame([(5, texts[0])], "item_id bigint, text string")
    found = decontaminate.find_leaks(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]), benchmark)
    assert [leak["similarity"] for leak in found.where("doc.doc_id = 0").first()["leaks"]] == [1.0]


def test_search_equals_alignment_with_whole_texts():
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [" ".join(r.choices(vocabulary, k=r.choice([1, 2, 3, 5, 9, 20]))) for _ in range(40)]
    texts = []
    for _ in range(100):
        copy = [w for w in r.choice(items).split() for w in r.choice([[w]] * 6 + [[], ["x"], [w, "y"]])]
        texts.append(" ".join(r.choices(vocabulary, k=r.randrange(20)) + copy + r.choices(vocabulary, k=r.randrange(20))))

    def similarity(item, text):
        item, text = (decontaminate._plain(pa.array([t])).hashes for t in (item, text))
        return decontaminate.align(item, text)[0] / (2 * len(item))

    assert leaks(items, texts) == [[i for i, item in enumerate(items) if similarity(item, text) >= 0.6] for text in texts]


def test_forward_recursion_is_exact():
    r = np.random.default_rng(0)
    model = hidden_states.Model(r.dirichlet(np.ones(3)), r.dirichlet(np.ones(3), 3), r.dirichlet(np.ones(5), 3).T)
    lengths = [1, 128, 129, 700]
    first = np.concatenate([[0], np.cumsum(lengths)])
    symbols = r.integers(0, 5, first[-1])
    for got, a, b in zip(hidden_states.log_likelihoods(model, symbols, first), first, first[1:], strict=False):
        state, expected = model.first, 0.0
        for symbol in symbols[a:b]:
            state = state @ model.moves * model.emits[symbol]
            expected += np.log(state.sum())
            state = state / state.sum()
        assert got == pytest.approx(expected)
    _, moves, emitted = hidden_states.expected_counts(model, symbols, first)
    assert moves.sum() == pytest.approx(len(symbols)) and emitted.sum(axis=1) == pytest.approx(np.bincount(symbols, minlength=5))


def test_vector_search_equals_all_products(spark):
    r = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in r.normal(size=24)]) for i in range(300)]
    vectors += [(300, None), (301, [float("nan")] * 24), (302, [None] * 24), (303, vectors[5][1]), (304, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors if v and len(v) == 24 and v[0] is not None and v[0] == v[0]}
    expected = []
    for q in range(0, 300, 100):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(ranked)]
    got = topk_search.top_k(df, df.where("vec_id % 100 = 0"), 10)
    assert sorted(tuple(x) for x in got.collect()) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_learned_operators_take_odd_rows(spark, rows):
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(None, 1), (3, None)], "doc_id bigint, label int")
    scores = quality.score(docs, quality.train(docs, labels)).toPandas()
    assert len(scores) == len(rows) and scores.score.between(0, 1).all()
    found = language.identify(docs, F.col("lang"), F.col("source")).select("doc.doc_id", "found.*").toPandas().set_index("doc_id")
    silent = [i for i, t, *_ in rows if not (t or "").strip()]
    assert len(found) == len(rows) and set(found.index[found.language == language.UNKNOWN]) == set(silent)
    likely = language_model.score_texts(docs, docs).toPandas()
    assert len(likely) == len(rows) and (likely.score < 0).all() and (likely.n_known == likely.n_tokens).all()


def test_training_reads_texts_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    texts = spark.createDataFrame([("one two",), ("three",), ("",)], "text string").select(seen("text").alias("text"))
    language_model.learn_states(texts, np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    assert read.value == 3


def test_results_written_later_take_small_batches(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "a", 10)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    before = spark.conf.get(corpus_pipeline.BATCH_CONF)
    try:
        for given, kept in (("64m", str(corpus_pipeline.BATCH_BYTES)), ("1m", "1m")):
            spark.conf.set(corpus_pipeline.BATCH_CONF, given)
            corpus_pipeline.keep_known_languages(spark, docs, "")
            assert spark.conf.get(corpus_pipeline.BATCH_CONF) == kept
    finally:
        spark.conf.set(corpus_pipeline.BATCH_CONF, before)


def test_every_declared_language_is_learned(spark):
    """Made-up languages, each with letters of its own; the last ones are declared least."""
    rows = [(f"l{i:03}", " ".join(chr(0x4E00 + 20 * i + k) * 3 for k in range(12))) for i in range(205) for _ in range(3 if i < 200 else 2)]
    docs = table(spark, [(n, text, lang, "a") for n, (lang, text) in enumerate(rows)])
    found = language.identify(docs, F.col("lang"), F.col("source")).select("doc.lang", "found.*").collect()
    assert len(found) == len(rows) and all(r["lang"] == r["language"] == r["from_text"] for r in found)


def test_empty_tables(spark):
    docs = table(spark, [])
    assert line_dedup.drop_shared_lines(docs).count() == 0
    assert jaccard_join.link_similar(docs).count() == 0
    assert mixing.mix(docs, lambda s: mixing.repeating_weights(s, (1, 2))).count() == 0
    assert licenses.find_licenses(docs).count() == secret_scan.find_secrets(docs).count() == 0
    assert language.identify(docs, F.col("lang"), F.col("source")).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert quality.score(docs, quality.train(docs, labels)).count() == 0
    assert language_model.score_texts(docs, docs).count() == 0
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_leaks(docs, benchmark).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert topk_search.top_k(vectors, vectors).count() == 0
