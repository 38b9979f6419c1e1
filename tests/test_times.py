"""Tests for timestamp parsing and formatting with a non-UTC session time zone."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lockstep.functions import times
from lockstep.operators.frames import create_small_dataframe
from lockstep.streaming.sinks import session_settings

# The malformed strings are synthetic test inputs.
TIMESTAMP_CASES = {
    "0": datetime(1970, 1, 1),
    "2024": datetime(1970, 1, 1, 0, 0, 2, 24_000),
    "0" * 30 + "1": datetime(1970, 1, 1, 0, 0, 0, 1_000),
    "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
    "2024-02-29": datetime(2024, 2, 29),
    "1582-10-10": datetime(1582, 10, 10),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2024-01-01T10:00Z": datetime(2024, 1, 1, 10),
    "2024-01-01T10:00:00.9999999Z": datetime(2024, 1, 1, 10, 0, 0, 999_999),
    "2024-01-01T10:00:00+02:00": datetime(2024, 1, 1, 8),
    "2024-01-01T10:00:00.5-00:30": datetime(2024, 1, 1, 10, 30, 0, 500_000),
    "2024-01-01T10:00:00+23:00": datetime(2023, 12, 31, 11),
} | dict.fromkeys(
    [
        None,
        "",
        " ",
        "now",
        "epoch",
        "-1",
        "+1",
        "1.5",
        "1\n",
        "١٢٣",
        "253402300800000",
        "9" * 30,
    ]
    + [
        "2024-01",
        "10:00:00",
        "2024-1-1",
        "2023-02-29",
        "0000-01-01",
        " 2024-01-01",
        "2024-01-01Z",
    ]
    + ["2024-01-01T", "2024-01-01\n", "2024-01-01T24:00:00", "2024-01-01T10:00:60"]
    + [
        "2024-01-01T10:00:00 UTC",
        "2024-01-01T10:00:00+24:00",
        "9999-12-31T23:00:00-05:00",
    ]
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time(spark, ansi):
    df = create_small_dataframe(
        spark, [{"text": text} for text in TIMESTAMP_CASES], "text string"
    ).repartition(1)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.select("text", times.parse_time("text")).collect())
            == TIMESTAMP_CASES
        )


@pytest.mark.parametrize(
    ("time", "text", "millis"),
    [
        (datetime(2025, 3, 9, 2, 30), "2025-03-09T02:30:00Z", 1_741_487_400_000),
        (datetime(1970, 1, 1, 0, 0, 0, 120_000), "1970-01-01T00:00:00.120000Z", 120),
        (
            datetime(1969, 12, 31, 23, 59, 59, 998_001),
            "1969-12-31T23:59:59.998001Z",
            -1,
        ),
        (datetime(1, 1, 1), "0001-01-01T00:00:00Z", -62_135_596_800_000),
        (None, None, None),
    ],
)
def test_timestamp_formatting_round_trips(spark, time, text, millis):
    result_df = (
        spark.range(1)
        .select(times.timestamp_lit(time).alias("time"))
        .withColumn("text", times.format_iso_timestamp("time"))
        .select("text", times.epoch_millis("time"), times.parse_time("text"))
    )
    assert tuple(result_df.first()) == (text, millis, time)


def test_timezone_aware_timestamp_converts_to_utc(spark):
    df = spark.sql("SELECT TIMESTAMP '2025-03-09 04:30:00+02:00' AS instant")
    assert df.select(times.to_utc_ntz("instant")).first()[0] == datetime(
        2025, 3, 9, 2, 30
    )


def test_pre_epoch_timestamp_floors_to_window_boundary(spark):
    df = spark.range(1).select(
        times.timestamp_lit(datetime(1969, 12, 31, 23, 50)).alias("time")
    )
    window_start = df.select(
        F.max(times.floor_time("time", timedelta(minutes=15)))
    ).first()[0]
    assert window_start == datetime(1969, 12, 31, 23, 45)
