import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from hoopline.functions import measures, numbers, times


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(sql, **columns):
        df = spark.createDataFrame(pa.table(columns))
        return [row[0] for row in df.selectExpr(sql).collect()]

    return evaluate_expr


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(evaluate, places):
    rng = random.Random(3)
    pairs = [
        (2300, 160),
        (-2300, 160),
        (2300, -160),
        (201, 200),
        (0, -3),
        (5 * 2**31 * 100, 7),
    ]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([-160, 3, 8, 32, 160]))
        for _ in range(500)
    ]
    unit = Decimal(10) ** -places
    expected = [float((Decimal(a) / b).quantize(unit, ROUND_HALF_UP)) for a, b in pairs]
    a, b = zip(*pairs)
    assert evaluate(numbers.rounded_ratio("a", "b", places), a=a, b=b) == expected


def test_rounded_ratio_is_null_for_zero_denominator_or_null_numerator(evaluate):
    assert evaluate(numbers.rounded_ratio("a", "b", 2), a=[3, None], b=[0, 2]) == [
        None,
        None,
    ]


def test_random_buckets_with_different_salts_are_independent(spark):
    split_expr, fold_expr = (
        numbers.random_bucket("id", 5, 42, salt) for salt in ("split", "folds")
    )
    buckets_df = spark.range(25_000).selectExpr(
        f"{split_expr} AS a", f"{fold_expr} AS b"
    )
    counts_df = buckets_df.groupBy("a", "b").count()
    sizes = [row["count"] for row in counts_df.collect()]
    assert len(sizes) == 25 and 850 < min(sizes) and max(sizes) < 1150


def test_measures_distinguish_null_from_malformed(evaluate):
    raw_values = [
        "34",
        "+7",
        "-0",
        None,
        "",
        "34:12",
        "47.1",
        "7\n",
        " 7",
        "1234567890",
        "٣",
    ]
    assert (
        evaluate(measures.measure("t", "INT"), t=raw_values) == [34, 7, 0] + [None] * 8
    )
    assert (
        evaluate(measures.is_malformed("t", "INT"), t=raw_values)
        == [False] * 4 + [True] * 7
    )


def test_decimal_measures(evaluate):
    raw_values = [
        "47.1",
        "2",
        "0.0001",
        "1.0E-4",
        "1.5E7",
        "47.1%",
        "5.",
        ".5",
        "NaN",
        "1e3",
    ]
    assert (
        evaluate(measures.measure("t", "DOUBLE"), t=raw_values)
        == [47.1, 2.0, 0.0001] + [None] * 7
    )


def test_local_days_ignore_offsets_and_follow_daylight_saving(evaluate):
    expected_dates = {
        "2025-01-02T00:30:00.000Z": date(2025, 1, 1),
        "2025-01-02T02:00:00-05:00": date(2025, 1, 1),
        "2025-03-09T04:30:00Z": date(2025, 3, 8),
        "2025-03-10T04:30:00Z": date(2025, 3, 10),
        "2025-06-01": date(2025, 5, 31),
        "2025-02-29": None,
        "2025-01-02T25:00:00Z": None,
        "2025-01": None,
        "TBD": None,
    }
    sql = times.local_day(times.start_utc("t"), "America/New_York")
    assert evaluate(sql, t=list(expected_dates)) == list(expected_dates.values())


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark):
    sql = times.hour_start("TIMESTAMP_NTZ '2025-10-05 02:15:09.5'")
    assert spark.sql(f"SELECT {sql}").first()[0] == datetime(2025, 10, 5, 2)


def test_date_sequence_is_null_for_reversed_range(evaluate):
    start, end = date(2026, 2, 28), date(2026, 3, 1)
    sequences = evaluate(times.date_sequence("a", "b"), a=[start, end], b=[end, start])
    assert sequences == [[start, end], None]
