"""Line parsing and single-rule behaviour on hand-made lines (all made up for the tests)."""

from tests.helpers import check, keywords, statuses

GOOD = '{"id": "XAW00123456", "year": 2025, "month": 3, "day": 14, "value": -2.3}'


def test_parse_edges(spark):
    lines = [
        GOOD,
        "",
        "   \t",
        "\x00\x00",
        '{"id": "XAW00123456", "year": 2025, "month": 3, "day": 14, "value": NaN}',
        '{"id": "XAW00123456", "year": 2025, "month": 3, "day": 14, "value": -Infinity}',
        '{"id": "XAW00123456", "year": 2025, "month": 3, "day": 14, "value": 1.0,}',
        "{'id': 'XAW00123456'}",
        "XAW00123456,2025,3,14,-2.3",
        GOOD + GOOD.replace("-2.3", "5.0"),
        GOOD + " trailing junk",
        '  "id": "XAW00123456",',
        "  " + GOOD,
    ]
    assert statuses(spark, lines) == [
        "valid", "malformed", "malformed", "malformed", "malformed", "malformed", "malformed",
        "malformed", "malformed", "valid", "valid", "invalid", "valid",
    ]


def test_duplicate_key_keeps_last(spark):
    line = '{"id": "XAW00123456", "year": 2025, "month": 13, "month": 4, "day": 1, "value": 1.5}'
    df = check(spark, [line])
    row = df.select("status", "record.month").collect()[0]
    assert row["status"] == "valid" and row["month"] == 4


def test_first_object_counts(spark):
    line = GOOD + GOOD.replace("-2.3", "5.0")
    row = check(spark, [line]).select("record.value").collect()[0]
    assert abs(row["value"] - (-2.3)) < 1e-6


def test_strict_types(spark):
    lines = [
        GOOD.replace('"year": 2025', '"year": "2025"'),
        GOOD.replace('"day": 14', '"day": 14.0'),
        GOOD.replace('"day": 14', '"day": null'),
        GOOD.replace('"month": 3', '"month": true'),
        GOOD.replace('"value": -2.3', '"value": 12'),
        GOOD.replace('"value": -2.3', '"value": 1.230e+01'),
        "42",
        '["XAW00123456", 2025]',
        "null",
        '"XAW00123456"',
    ]
    assert keywords(spark, lines) == [
        ["type@/year"], ["type@/day"], ["type@/day"], ["type@/month"], [], [],
        ["type@"], ["type@"], ["type@"], ["type@"],
    ]


def test_keyword_applies_to_own_type(spark):
    # A fractional year is a number: type fails, and the minimum applies too.
    lines = [GOOD.replace('"year": 2025', '"year": 7.5'), GOOD.replace('"year": 2025', '"year": "1800"')]
    assert keywords(spark, lines) == [["minimum@/year", "type@/year"], ["type@/year"]]


def test_missing_keys_give_one_required_and_skip_fields(spark):
    line = '{"id": "bad", "year": 1800, "value": 500}'
    assert keywords(spark, [line]) == [["required@"]]
    assert keywords(spark, [line], deep=True) == [["maximum@/value", "minimum@/year", "pattern@/id", "required@"]]


def test_case_and_spelling_count_as_missing(spark):
    line = '{"ID": "XAW00123456", "Year": 2025, "mnth": 3, "day": 1, "value": 1}'
    assert keywords(spark, [line]) == [["required@"]]


def test_bounds_are_inclusive_and_exact(spark):
    lines = [
        GOOD.replace("-2.3", "-273.15"),
        GOOD.replace("-2.3", "-273.151"),
        GOOD.replace("-2.3", "100"),
        GOOD.replace("-2.3", "100.0000001"),
        GOOD.replace('"month": 3', '"month": 0'),
        GOOD.replace('"month": 3', '"month": 14').replace("-2.3", "315.2"),
    ]
    assert keywords(spark, lines) == [
        [], ["minimum@/value"], [], ["maximum@/value"], ["minimum@/month"], ["maximum@/month", "maximum@/value"],
    ]


def test_pattern_is_unanchored_ascii_search(spark):
    ids = ["XAW00123456", "QXAW00123456", " XAW00123456 ", "xaw00123456", "", "XA12", "ＸＡＷ００１２３４５６"]
    lines = [GOOD.replace("XAW00123456", i) for i in ids]
    assert [k == [] for k in keywords(spark, lines)] == [True, True, True, False, False, False, False]


def test_out_of_range_integers_fail_conversion(spark):
    lines = [
        GOOD.replace('"day": 14', '"day": 3000000000'),
        GOOD.replace('"year": 2025', '"year": 3000000000'),
        GOOD.replace('"month": 3', '"month": 3000000000'),
    ]
    df = check(spark, lines).orderBy("byte_offset").select("status", "failure_field").collect()
    got = [(r["status"], r["failure_field"] if r["status"] == "failed" else None) for r in df]
    assert got == [("failed", "day"), ("failed", "year"), ("invalid", None)]


def test_other_keywords(spark):
    contract = {
        "type": "object",
        "properties": {
            "id": {"type": "string", "minLength": 11, "maxLength": 11},
            "value": {"type": "number", "multipleOf": 0.1},
            "qflag": {"enum": ["", "S", "X", "G"]},
        },
        "required": ["id", "value"],
        "additionalProperties": False,
    }
    lines = [
        '{"id": "XAW00123456", "value": 1.230e+01, "qflag": "S"}',
        '{"id": "XAW0012345", "value": -273.15, "qflag": "s"}',
        '{"id": "XAW00123456", "value": 1, "qflag": null, "note": "x"}',
        '{"id": "XAW001234567", "value": 0.3, "qflag": 5}',
    ]
    assert keywords(spark, lines, contract=contract) == [
        [],
        ["enum@/qflag", "minLength@/id", "multipleOf@/value"],
        ["additionalProperties@"],
        ["enum@/qflag", "maxLength@/id"],
    ]


def test_unknown_keyword_raises_before_running():
    import pytest

    from feedvet.operators.checks import Contract

    with pytest.raises(ValueError):
        Contract({"type": "object", "properties": {"a": {"type": "string", "fancyRule": 1}}})


def test_combinators(spark):
    contract = {"anyOf": [{"type": "string"}, {"type": "integer"}], "not": {"type": "null"}}
    assert keywords(spark, ['"a"', "7", "7.5", "null"], contract=contract) == [
        [], [], ["anyOf@"], ["anyOf@", "not@"]
    ]


def test_defaults_fill_unset_fields(spark):
    import json

    from feedvet.sources.documents import output_record

    record = output_record(json.dumps({
        "type": "record", "name": "r",
        "fields": [{"name": "id", "type": "string"}, {"name": "year", "type": "int"},
                   {"name": "month", "type": "int"}, {"name": "day", "type": "int"},
                   {"name": "value", "type": "float"},
                   {"name": "feed", "type": "string", "default": "station-feed"},
                   {"name": "qc_level", "type": "int", "default": 0}],
    }))
    line = GOOD.replace("}", ', "feed": "other", "qc_level": 3}')
    row = check(spark, [line], record=record).select("record.*").collect()[0]
    assert (row["feed"], row["qc_level"]) == ("station-feed", 0)


def _reading(**changed):
    """A line with some members replaced by text as written."""
    members = {"id": '"XAW00123456"', "year": "2020", "month": "3", "day": "1", "value": "5"} | changed
    return "{" + ", ".join(f'"{k}": {v}' for k, v in members.items()) + "}"


def test_bounds_compare_exactly_next_to_the_bound(spark):
    lines = [_reading(value=v) for v in ("100.0000000000000000001", "100.0", "-273.1500000000000000001", "-273.15", "1e300")]
    assert keywords(spark, lines) == [["maximum@/value"], [], ["minimum@/value"], [], ["maximum@/value"]]


def test_long_numbers_are_integers_only_as_written(spark):
    forty = "1" * 40
    lines = [_reading(year=forty), _reading(day="12345678901234567890.0"), _reading(day="12345678901234567890"), _reading(day="1e2")]
    assert keywords(spark, lines) == [[], ["type@/day"], [], ["type@/day"]]
    assert statuses(spark, lines) == ["failed", "invalid", "failed", "invalid"]


def test_checks_stay_in_methods_that_java_compiles(spark):
    generated = check(spark, ["{}"]).where("status = 'valid'").select("record.*")._jdf.queryExecution().debug().codegenToSeq()
    sizes = [generated.apply(i)._3().maxMethodCodeSize() for i in range(generated.size())]
    assert sizes and max(sizes) < 8000
