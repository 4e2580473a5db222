"""Tests for column expressions, using Python's arithmetic and date handling as the reference."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, to_json

from tallywatch.functions import dates, json_text, labels, numbers, rules

few_examples = settings(max_examples=8, deadline=None, database=None)
money = st.decimals(-(10**20), 10**20, places=4)


def evaluate(spark, schema, inputs, expression) -> list:
    """Evaluate the expression for each row and return the values in input order."""
    input_rows = [
        values if isinstance(values, tuple) else (values,) for values in inputs
    ]
    return [
        row[0]
        for row in spark.createDataFrame(input_rows, schema)
        .select(expression)
        .collect()
    ]


def exact_pct(numerator, denominator, places):
    if denominator == 0:
        return None
    percentage = Fraction(numerator) * 100 / Fraction(denominator)
    rounded_units = int(abs(percentage) * 10**places + Fraction(1, 2))
    return float(rounded_units if percentage >= 0 else -rounded_units) / 10**places


@pytest.mark.parametrize(
    ("as_of", "start"),
    [
        ("2026-08-19", "2026-05-25"),
        ("2026-08-17", "2026-05-25"),
        ("2026-08-16", "2026-05-18"),
    ],
)
def test_trailing_weeks_start_on_a_monday(as_of, start):
    assert dates.trailing_weeks(date.fromisoformat(as_of)).start == date.fromisoformat(
        start
    )


@given(st.dates())
def test_quarter_to_date_starts_on_first_day_of_quarter(as_of):
    start = dates.quarter_to_date(as_of).start
    assert (start.day, start.month % 3) == (
        1,
        1,
    ) and 0 <= as_of.month - start.month <= 2


@few_examples
@given(st.lists(st.dates(date(1900, 1, 1), date(2400, 1, 1)), min_size=1, max_size=40))
def test_buckets_change_exactly_at_utc_midnight(spark, days):
    midnights = [datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in days]
    timestamps = [ts + timedelta(microseconds=n) for ts in midnights for n in (-1, 0)]
    day_col = dates.utc_day("ts")
    buckets_col = array(day_col, dates.week_start("ts"), dates.period_start(day_col))
    assert evaluate(spark, "ts timestamp", timestamps, buckets_col) == [
        [
            d,
            d - timedelta(d.weekday()),
            d - timedelta((d - date(2025, 12, 1)).days % 28),
        ]
        for d in (ts.date() for ts in timestamps)
    ]


def test_date_labels(spark):
    labels_col = array(dates.week_label("day"), dates.quarter_label(date(2026, 8, 19)))
    assert evaluate(spark, "day date", [date(2026, 7, 6)], labels_col) == [
        ["Jul 6", "Jul–Aug 2026"]
    ]


def test_tiers_are_case_sensitive_and_untrimmed(spark):
    expected = {
        "Non-Enterprise": ["ENT", "ENT_T1"],
        "T1 SME": ["T1", "ENT_T1"],
        "T4 SME": ["T24", "T24"],
        "enterprise": ["OTH", "OTH"],
        "T1 SME ": ["OTH", "OTH"],
        None: ["OTH", "OTH"],
    }
    detailed_tier_col = labels.detailed_tier("segment")
    tiers_col = array(detailed_tier_col, labels.reporting_tier(detailed_tier_col))
    assert evaluate(spark, "segment string", expected, tiers_col) == list(
        expected.values()
    )


def test_amount_band_lower_bound_is_inclusive(spark):
    expected = {
        Decimal(-5): "0-10k",
        Decimal("9999.9999"): "0-10k",
        Decimal(10_000): "10k-100k",
        Decimal(100_000): "100k-1m",
        Decimal(1_000_000): "1m+",
        None: None,
    }
    bands = evaluate(spark, "amount_usd decimal(18,4)", expected, labels.amount_band())
    assert bands == list(expected.values())


@few_examples
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_percentages_are_exact_for_arbitrary_amounts(spark, pairs):
    pairs = [
        *pairs,
        (Decimal("123449.96"), Decimal(10**8)),
        (Decimal(-1), Decimal(2 * 10**6)),
    ]
    schema = "part decimal(28,4), whole decimal(28,4)"
    actual = evaluate(spark, schema, pairs, numbers.pct_or_null("part", "whole", 4))
    assert actual == [exact_pct(*pair, 4) for pair in pairs]


@pytest.mark.parametrize("places", [1, 3, 4])
def test_percentage_rounding_modes_on_ties(spark, places):
    denominators = [0, 16, 80, 400, 2_000, 3_200, 16_000, 200_000, 2_000_000, -3_200]
    pairs = [
        (numerator, denominator)
        for numerator in range(-20, 300)
        for denominator in denominators
    ]
    percentages_col = array(
        numbers.pct_or_null("part", "whole", places),
        numbers.pct_or_zero("part", "whole", places),
    )
    assert evaluate(spark, "part bigint, whole bigint", pairs, percentages_col) == [
        [
            exact_pct(numerator, denominator, places),
            round(numerator / denominator * 100, places) if denominator else 0,
        ]
        for numerator, denominator in pairs
    ]


def test_integer_parsing_truncates_decimals_and_defaults_invalid_input_to_zero(spark):
    expected = {
        "12.7": 12,
        "-3.9": -3,
        " 8 ": 8,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
    }
    expected |= dict.fromkeys(
        [None, "", "12 ms", "12d", "Infinity", "NaN", "1e999", "true"], 0
    )
    actual = evaluate(
        spark, "text string", expected, numbers.parse_integer_or_default("text")
    )
    assert actual == list(expected.values())


def test_rule_keys_split_into_distinct_trimmed_ids(spark):
    actual = evaluate(
        spark,
        "rule_key string",
        ["R2, R1,R2,,r1 ", "", None],
        rules.parse_fired_rules(),
    )
    assert actual == [["R2", "R1", "r1"], [], []]


def test_detects_actions_that_require_verification(spark):
    expected = {
        '[{"type":"VERIFY"},{"type":"ACCEPT"}]': True,
        '[{"type":"ACCEPT","params":{"type":"INBOX"}}]': True,
        '[{"type":"ACCEPT"},{"type":"ACCEPT"}]': False,
        '[{"type":"ACCEPT"},{"type": "VERIFY"},{"type":"verify"}]': False,
        '[{"type":"ACCEPT"},{"type":"VERIFY"},{"type":"THREE_FACTOR_AUTH_ACTION"}]': False,
        None: False,
    }
    requires_verification_col = rules.requires_verification(
        rules.extract_action_types("actions")
    )
    assert evaluate(
        spark, "actions string", expected, requires_verification_col
    ) == list(expected.values())


def test_json_parsing_requires_a_single_complete_object(spark):
    # Synthetic test data with deliberately malformed JSON.
    expected = {
        ' {"a": 1, "b": [{"c": "x"}]}\n': '{"a":"1","b":[{"c":"x"}]}',
        '{"a": true, "b": "no list"}': '{"a":"true"}',
        '{"b": [3, {"c": "x"}]}': '{"b":[null,{"c":"x"}]}',
    }
    expected |= dict.fromkeys(
        ['{"a":1', '{"a":1} x', '{"a":1}}', "{'a':1}", "[{}]", "", None]
    )
    expected |= dict.fromkeys(
        ['{"a":1},"b":[]', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1},', "null"]
    )
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_col = json_text.parse_json_object(
        "text", "struct<a: string, b: array<struct<c: string>>>"
    )
    actual = (
        input_df.select(parsed_col.alias("value")).select(to_json("value")).collect()
    )
    assert [row[0] for row in actual] == list(expected.values())


def test_canonical_json_ignores_only_formatting_differences(spark):
    texts = [
        '{"b": [1.0, "é"], "a": null}',
        '{"a":null,\n"b":[1,"\\u00e9"]}',
        '{"b":[1,"é"]}',
    ]
    texts.append("a: 1")
    original, reformatted, missing_key, malformed = evaluate(
        spark, "t string", texts, json_text.canonicalize_json("t")
    )
    assert original == reformatted != missing_key and malformed == "a: 1"


def test_json_string_quoting_round_trips(spark):
    texts = ['say "hi"\n\\ ↓\x01', ""]
    quoted = evaluate(spark, "text string", texts, json_text.quote_json_string("text"))
    assert [json.loads(text) for text in quoted] == texts
