"""Tests for hour keys, UTC arithmetic, HTML links and JSON validation."""

from __future__ import annotations

import html
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from forgepulse.functions import hours, json_text, links, utc
from tests.support import at, make_df, collect_rows


@pytest.mark.parametrize(
    ("run_time", "key"),
    [
        (datetime(2025, 3, 31, 11, 20), "2025-03-31-9"),
        (datetime(2025, 1, 1, 1, 59), "2024-12-31-23"),
        (datetime(2025, 3, 1, 10, tzinfo=timezone(timedelta(hours=8))), "2025-03-01-0"),
    ],
)
def test_target_hour_key_lags_two_hours_and_is_not_zero_padded(run_time, key):
    assert hours.target_hour_key(run_time) == key


def test_hour_range_is_inclusive():
    start = at("2025-03-31 09:30")
    end = at("2025-03-31 11:00")
    assert [
        hour
        for hour in range(24)
        if hours.is_hour_in_range(f"2025-03-31-{hour}", start, end)
    ] == [9, 10, 11]


def test_file_name_and_hour_round_trip(spark):
    names = ["2025-03-09-2.json.gz", "2025-03-09-10.json.gz", "2024-02-29-0.json.gz"]
    files_df = make_df(spark, [(name,) for name in names], "file_name string")
    converted_df = files_df.select(
        hours.file_hour().alias("hour"),
        hours.archive_name(hours.file_hour()).alias("name"),
    )
    assert collect_rows(converted_df) == list(
        zip(map(at, ["2025-03-09 02:00", "2025-03-09 10:00", "2024-02-29"]), names)
    )


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-09 02:30:00.5",
        "2025-03-16 23:59:59.999999",
        "2025-03-17 00:00:00",
        "1969-12-31 23:59:59.9996",
    ],
)
def test_datetime_functions_use_utc_and_truncate_instead_of_rounding(spark, text):
    timestamp = at(text)
    timestamp_col = utc.from_timestamp_ntz("wall")
    cases = {
        "date": (utc.date_of(timestamp_col), timestamp.date()),
        "hour": (utc.hour_of_day(timestamp_col), timestamp.hour),
        "week": (
            utc.week_start(timestamp_col),
            date.fromisocalendar(*timestamp.isocalendar()[:2], 1),
        ),
        "second": (
            utc.truncate_to_seconds(timestamp_col),
            timestamp.replace(microsecond=0),
        ),
        "milli": (
            utc.to_timestamp_ntz_millis(timestamp_col),
            timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000),
        ),
    }
    result_df = make_df(spark, [(timestamp,)], "wall timestamp_ntz").select(
        [column.alias(name) for name, (column, _) in cases.items()]
    )
    assert collect_rows(result_df) == [
        tuple(expected for _, expected in cases.values())
    ]


def test_html_link_escapes_url(spark):
    url = "http://code.example/<a>&amp;\"b'%s"
    (link,) = collect_rows(
        make_df(spark, [(url,)], "url string").select(links.html_link(col("url")))
    )[0]
    assert link == f'<a href="{html.escape(url)}" target="_blank">點我</a>'


def test_json_validation_accepts_only_a_single_object(spark):
    valid_texts = ["{}", ' {"a": [1, {"b": null}]}\t']
    # Synthetic inputs that are deliberately malformed or not JSON objects.
    invalid_texts = [
        "",
        "[{}]",
        "7",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    texts_df = make_df(
        spark, [(text,) for text in valid_texts + invalid_texts], "text string"
    )
    text_col = col("text")
    assert collect_rows(texts_df.filter(json_text.is_object(text_col))) == [
        (text,) for text in valid_texts
    ]
    assert collect_rows(
        texts_df.filter(json_text.parse_object_variant(text_col).isNotNull())
    ) == [(text,) for text in valid_texts]
