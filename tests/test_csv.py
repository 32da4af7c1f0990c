"""Test CSV record parsing and type casting. The malformed input is synthetic."""

import gzip
from decimal import Decimal
from random import Random

import pytest

from payrel.schema import BANKS, TXNS, USERS
from payrel.sources.csv_dialect import parse_records
from payrel.workspace import literal_rows
from tests.support import parse_timestamp, rows


def parsed(spark, table, texts, *columns):
    records_df = literal_rows(spark, zip(texts), "record_text string")
    return rows(parse_records(records_df, table).select(*columns))


def test_quoting_distinguishes_null_from_empty_string(spark):
    texts = ["1,", '1,""', "1, ", "1,NULL", '1,"a ""b"", c"', "1,a\\"]
    expected_names = [None, "", " ", "NULL", 'a "b", c', "a\\"]
    assert parsed(spark, BANKS, texts, "bank_name") == list(zip(expected_names))


def test_invalid_quoting_and_wrong_field_counts_are_malformed(spark):
    texts = ["", "1", "1,a,", '1,"a', '1,"a"b', '1,a"b', '1, "a"', '1,"a" ']
    assert set(parsed(spark, BANKS, texts, "malformed", "bank_id")) == {(True, None)}


def test_ids_must_be_64_bit_integers(spark):
    valid_ids = {
        " 007 ": 7,
        "+7": 7,
        '"7"': 7,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_ids = ["4.0", str(2**63), "1 2", "\t7", "٧", '""', "-", "7L", '"7\n"']
    texts = [f"{raw_id},a" for raw_id in [*valid_ids, *invalid_ids]]
    assert parsed(spark, BANKS, texts, "bank_id", "bank_id_misfit") == [
        *((value, False) for value in valid_ids.values()),
        *[(None, True)] * len(invalid_ids),
    ]


def test_amounts_round_half_away_from_zero_before_overflow_check(spark):
    raw_amounts = [
        "5.125",
        "-5.125",
        "5",
        "9999999999.994",
        "9999999999.995",
        '"2,340.75"',
        "1e3",
    ]
    texts = [
        f"1,1,1,1,1,1,{amount},2025-01-01 00:00:00,FAILED," for amount in raw_amounts
    ]
    valid_amounts = map(Decimal, ["5.13", "-5.13", "5.00", "9999999999.99"])
    assert parsed(spark, TXNS, texts, "amount") == list(
        zip([*valid_amounts, None, None, None])
    )
