"""Tests for column expressions."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from pyspark.sql.functions import col

from blotter.functions.localtime import (
    floor_div,
    local_midnight,
    month_name,
    to_local,
    weekday_name,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import frame


@pytest.mark.parametrize("zone", ["US/Central", "Europe/Berlin", "Australia/Lord_Howe"])
def test_local_time_matches_zoneinfo_regardless_of_session_timezone(any_spark, zone):
    utc_timestamps = [
        datetime(2018, 12, 30, microsecond=1) + timedelta(minutes=30 * step)
        for step in range(17_800)
    ]
    local_col = to_local(col("utc"), zone)
    result_df = frame(
        any_spark, [(utc_ts,) for utc_ts in utc_timestamps], "utc timestamp_ntz"
    ).select(
        "utc",
        local_col,
        weekday_name(local_col),
        month_name(local_col),
        col("utc") >= local_midnight(date(2019, 7, 1), zone),
    )
    local_timestamps = (
        utc_ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for utc_ts in utc_timestamps
    )
    assert collect_sorted_rows(result_df) == [
        (
            utc_ts,
            local_ts,
            f"{local_ts:%A}",
            f"{local_ts:%B}",
            local_ts >= datetime(2019, 7, 1),
        )
        for utc_ts, local_ts in zip(utc_timestamps, local_timestamps)
    ]


def test_null_timestamp_has_null_month_and_weekday_names(spark):
    null_ts_df = spark.range(1).selectExpr(
        "IF(id = 1, TIMESTAMP_NTZ '2020-01-01', NULL) AS local"
    )
    assert collect_sorted_rows(
        null_ts_df.select(month_name("local"), weekday_name("local"))
    ) == [(None, None)]


def test_floor_div_is_exact_for_negative_and_large_integers(spark):
    numbers = [-(2**62) - 1, -7, -1, 0, 6, 7, 2**62 + 1]
    result_df = frame(spark, [(number,) for number in numbers], "n long").select(
        floor_div(col("n"), 7)
    )
    assert collect_sorted_rows(result_df) == [(number // 7,) for number in numbers]
