"""Test percentages, sums, time buckets, labels and profiles."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from payrel.functions import clock, labels
from payrel.functions.measures import percent, sum_amounts
from payrel.profile import DEFAULT, load_profile, matches
from payrel.workspace import literal_rows
from tests.support import parse_timestamp, rows


@pytest.mark.parametrize("places", [0, 1, 2])
def test_percent_rounds_half_up_exactly(spark, places):
    pairs = [
        (part, whole) for whole in (1, 8, 32, 160, 4000) for part in range(whole + 1)
    ]
    pairs.append((23 * 10**10, 4000 * 10**10))
    df = literal_rows(spark, pairs, "part bigint, whole bigint")
    unit = Decimal(1).scaleb(-places)
    assert rows(df.select(percent("part", "whole", places))) == [
        ((Decimal(100 * part) / whole).quantize(unit, ROUND_HALF_UP),)
        for part, whole in pairs
    ]


def test_percent_is_null_for_zero_denominator(spark):
    assert rows(spark.range(1).select(percent("id", "id"))) == [(None,)]


def test_sum_amounts_is_exact_when_total_paise_exceed_int64(spark):
    max_amount = Decimal("9999999999.99")
    df = spark.range(10_000_000).select(lit(max_amount).alias("amount"))
    assert rows(df.agg(sum_amounts())) == [(max_amount * 10_000_000,)]


def test_sum_amounts_handles_mixed_signs_and_nulls(spark):
    amounts = [
        Decimal(text) for text in ("-100.01", "99.99", "0.03", "-12345.67", "250.00")
    ]
    df = literal_rows(
        spark, [[amount] for amount in [*amounts, None]], "amount decimal(12,2)"
    )
    assert rows(df.agg(sum_amounts())) == [(sum(amounts),)]
    assert rows(df.limit(0).agg(sum_amounts())) == [(0,)]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    df = literal_rows(
        spark, [[parse_timestamp("2025-03-09 02:30:00")]], "txn_time timestamp_ntz"
    )
    (buckets,) = rows(df.select(*map(clock.bucket, clock.TIME_BUCKETS)))
    assert dict(zip(clock.TIME_BUCKETS, buckets, strict=True)) == {
        "hour": 2,
        "hour_block": 0,
        "hour_start": parse_timestamp("2025-03-09 02:00:00"),
        "weekday": "Sun",
        "day": dt.date(2025, 3, 9),
        "month": dt.date(2025, 3, 1),
    }
    assert rows(
        df.select(clock.from_epoch_seconds(clock.epoch_seconds("txn_time")))
    ) == rows(df)


def test_seconds_between_rounds_down_in_both_directions(spark):
    timestamps = [
        [
            parse_timestamp("2025-03-09 01:59:59.5"),
            parse_timestamp("2025-03-09 03:00:00"),
        ]
    ]
    df = literal_rows(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    result_df = df.select(
        clock.seconds_between("a", "b"), clock.seconds_between("b", "a")
    )
    assert rows(result_df) == [(3600, -3601)]


def test_rupee_labels(spark):
    expected = {
        "0.50": "₹0",
        "-123456.00": "₹-123,456",
        "99999.00": "₹99,999",
        "99999.50": "₹100,000",
        "100000.00": "₹1.00 L",
        "112500.00": "₹1.12 L",
        "9999999.00": "₹100.00 L",
        "10000000.00": "₹1.00 Cr",
        "123456000000.00": "₹12345.60 Cr",
    }
    df = literal_rows(
        spark, [[Decimal(text)] for text in expected], "amount decimal(22,2)"
    )
    assert rows(df.select(labels.rupee_label("amount"))) == list(zip(expected.values()))


def test_percent_label_matches_python_float_formatting(spark):
    df = spark.range(10_001).selectExpr("CAST(id * 0.01 AS DECIMAL(5, 2)) AS rate")
    for rate, label in rows(df.select("rate", labels.percent_label("rate"))):
        assert label == f"{float(rate):.1f}%"


def test_matches_returns_false_for_null(spark):
    df = literal_rows(
        spark, [("a", "8"), ("a", None), ("b", "8")], "kind string, os string"
    )
    result_df = df.select(matches({"kind": ["a"], "os": ["8"]}))
    assert rows(result_df) == [(True,), (False,), (False,)]


def test_profile_file_overrides_only_the_sections_it_defines(tmp_path):
    path = tmp_path / "own.toml"
    path.write_text('[pocket]\nlabel = "Lunch"\nwhere = { hour = [12] }\n')
    profile = load_profile(str(path))
    assert (profile.pocket.label, profile.pocket.where) == ("Lunch", {"hour": [12]})
    assert profile.risk == DEFAULT.risk


def test_unknown_profile_section_raises(tmp_path):
    path = tmp_path / "own.toml"
    path.write_text("[pockets]\n")
    with pytest.raises(ValueError, match="pockets"):
        load_profile(str(path))
