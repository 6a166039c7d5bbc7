"""Tests for column expressions against known values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.functions import clock, json, labels, sqltext, tails
from holdfast.functions.buckets import Buckets
from holdfast.functions.numbers import divide_half_even
from holdfast.functions.text import iso_instant, strict_date
from tests.support import NAN, parse_utc, collect_records


@pytest.fixture
def apply(table):
    def evaluate(column_fn, data_type, values):
        df = table(f"x {data_type}", [(value,) for value in values])
        return [
            row["y"]
            for row in collect_records(df.select(column_fn(F.col("x")).alias("y")))
        ]

    return evaluate


def test_age_groups_include_upper_bound(apply):
    groups = apply(
        labels.age_group, "double", [-10, 0, 24, 24.5, 54, 120, 130, None, NAN]
    )
    assert groups == [
        "unknown",
        "<25",
        "<25",
        "25-34",
        "45-54",
        "55+",
        "unknown",
        "unknown",
        "unknown",
    ]


def test_risk_levels_include_lower_bound(apply):
    assert apply(labels.risk_level, "double", [0.2, 0.4, 0.6999, 0.7]) == [
        "low",
        "medium",
        "medium",
        "high",
    ]


def test_monitoring_labels_normalize_to_fixed_categories(apply):
    raw = [None, "", " ", " FEMALE\t", " Pos", "unknown"]
    assert apply(labels.monitored_gender, "string", raw) == [
        "unknown",
        "unknown",
        "other",
        "female",
        "other",
        "other",
    ]
    assert apply(labels.monitored_plan, "string", raw) == [
        "unknown",
        "unknown",
        "outro",
        "outro",
        "pos",
        "outro",
    ]


def test_date_and_timestamp_parsing_is_strict(apply):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025-01-05\n",
        "2025-01-05T00",
        "0000-01-01",
    ]
    assert apply(strict_date, "string", date_strings) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]
    timestamp_strings = [
        "2025-03-01T09:00:00.000001-03:00",
        "2025-03-01T12:00Z",
        "2025-03-01T12:00:00",
        "2025-03-01T25:00:00Z",
        "now",
    ]
    assert apply(iso_instant, "string", timestamp_strings) == [
        parse_utc("2025-03-01 12:00:00.000001"),
        parse_utc("2025-03-01 12:00"),
        *[None] * 3,
    ]


def test_utc_week_ignores_session_time_zone(apply, settings):
    timestamps = [
        parse_utc("2025-04-06 23:59:59.999999"),
        parse_utc("2025-04-07"),
        parse_utc("1969-12-28 23:00"),
    ]
    with settings({"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert apply(clock.utc_week, "timestamp", timestamps) == [
            date(2025, 3, 31),
            date(2025, 4, 7),
            date(1969, 12, 22),
        ]


def test_tail_probabilities_match_published_values(apply):
    assert apply(
        tails.kolmogorov_tail, "double", [0, 0.5, 0.82757356, 1.0, 1.35809864, 19]
    ) == pytest.approx([1, 0.96394524, 0.5, 0.26999967, 0.05, 0], rel=1e-6, abs=0)
    assert apply(
        tails.two_sided_normal_tail, "double", [-0.3, 1.959963985, 30, 38]
    ) == pytest.approx([1, 0.05, math.erfc(30 / math.sqrt(2)), 0], rel=1e-8, abs=0)
    assert apply(
        lambda x: tails.chi_squared_tail(x, F.lit(4)),
        "double",
        [0, 9.48772904, 1000, 1e22],
    ) == pytest.approx([1, 0.05, 501 * math.exp(-500), 0], rel=1e-8, abs=0)


def test_division_rounds_exact_ties_to_even(apply):
    assert apply(
        lambda x: divide_half_even(x, F.lit(40), 2), "double", [107, 109, 108]
    ) == [2.68, 2.72, 2.7]


def test_object_keys_requires_single_valid_json_object(apply):
    # Synthetic lines, deliberately corrupted for this test.
    invalid_lines = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1} x',
        '{"a":1}]',
        "{},{}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\n"}',
    ]
    assert apply(json.object_keys, "string", invalid_lines) == [None] * len(
        invalid_lines
    )
    assert apply(
        json.object_keys, "string", ["{}", ' {"a": null,\n"b": {"c": [1]}}\n']
    ) == [[], ["a", "b"]]


def test_sql_literals_round_trip(spark):
    strings = ["it's", "a\\b", "${spark.master}", "cobrança", "", None]
    numbers = [0.1 + 0.2, -1e-300, 5e22, None]
    row = (
        spark.range(1)
        .selectExpr(*map(sqltext.string, strings), *map(sqltext.number, numbers))
        .first()
    )
    assert list(row) == [*strings, *numbers]


def test_bucket_quantiles_interpolate_and_clamp_to_last_bound(table):
    buckets = Buckets("x", (10, 20, 40))
    counts_df = table("x double", [(x,) for x in (10, 25, 30, 99)]).agg(
        *buckets.counts()
    )
    assert list(
        counts_df.select(
            *(buckets.quantile(percentile) for percentile in (10, 25, 50, 99))
        ).first()
    ) == [4, 10, 30, 40]
