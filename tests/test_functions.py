from __future__ import annotations

import math
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import functions as F

from tests.shops import at, usd
from tests.support import rows
from tillwise.functions.numbers import percent, safe_divide, rounded_ratio
from tillwise.functions.text import normalize, page_of, trim_spaces
from tillwise.functions.times import (
    day_of,
    epoch_micros,
    hour_of,
    hours_interval,
    month_of,
    seconds_between,
    time_bucket_start,
)
from tillwise.sources.literals import create_literal_table


def apply_to_texts(spark, column_fn, texts):
    return [
        row[0]
        for row in create_literal_table(spark, zip(texts), "text string")
        .select(column_fn("text"))
        .collect()
    ]


def test_trim_spaces_removes_space_separators_but_not_tabs_or_inner_spaces(spark):
    cases = {
        "  A b\u3000 ": "A b",
        "\ta\n": "\ta\n",
        "   ": "",
        "\u200bé ": "\u200bé",
        None: None,
    }
    assert apply_to_texts(spark, trim_spaces, cases) == list(cases.values())


def test_normalize_lowercases_unicode_and_is_idempotent(spark):
    cases = {" NULL ": "null", "ÉTÉ ": "été", "ДОМ": "дом", "": ""}
    assert apply_to_texts(spark, normalize, cases) == list(cases.values())
    assert apply_to_texts(spark, normalize, cases.values()) == list(cases.values())


def test_page_of_strips_query_string_and_fragment(spark):
    cases = {"/a?b#c": "/a", "/a#b?c": "/a", "?": "", "/a": "/a"}
    assert apply_to_texts(spark, page_of, cases) == list(cases.values())


def test_percent_matches_exact_rounding_for_small_denominators(spark):
    ratios_df = spark.range(1, 401).select(
        F.explode(F.sequence(F.lit(0), "id")).alias("part"), "id"
    )
    for numerator, denominator, actual in rows(
        ratios_df.withColumn("pct", percent("part", "id"))
    ):
        assert (
            actual
            == math.floor(Fraction(10_000 * numerator, denominator) + Fraction(1, 2))
            / 100
        )


def test_ties_round_away_from_zero_and_near_ties_do_not(spark):
    cases = [
        (usd(2.01), 2),
        (usd(-2.01), 2),
        (usd("1004999999999.99"), 10**12),
        (usd(1), 0),
        (None, 1),
    ]
    result_df = create_literal_table(
        spark, cases, "amount decimal(20,2), n long"
    ).select(rounded_ratio("amount", "n"))
    assert rows(result_df) == [(1.01,), (-1.01,), (1.0,), (None,), (None,)]


def test_division_by_zero_returns_null(spark):
    assert rows(spark.range(1).select(safe_divide(F.lit(1), "id"))) == [(None,)]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    df = create_literal_table(
        spark,
        [(at("03-10 01:30"), at("03-10 02:30:00.500"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    result_df = df.select(
        hour_of("b"),
        day_of("b"),
        month_of("b"),
        seconds_between("a", "b"),
        F.col("a") + hours_interval(1),
    )
    assert rows(result_df) == [
        (
            at("03-10 02:00"),
            date(2024, 3, 10),
            date(2024, 3, 1),
            3600.5,
            at("03-10 02:30"),
        )
    ]


def test_time_bucket_start_floors_pre_epoch_timestamps(spark):
    df = create_literal_table(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 999_999),)], "a timestamp_ntz"
    )
    assert rows(df.select(time_bucket_start(epoch_micros("a"), 10))) == [(-10,)]
