"""Tests for column functions, using plain Python as the reference where possible. All test data is synthetic."""

import csv
import io
import random
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NON_DEFAULT_SETTINGS, create_df, collect_tuples
from tillhouse.functions import bands, csv_fields, dates, money, numbers, text
from tillhouse.session import settings


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_df(spark, zip(values), f"value {data_type}").repartition(1)
        return [
            result for (result,) in collect_tuples(df.select(function(F.col("value"))))
        ]

    return evaluate


def random_texts(alphabet, count=400, longest=8):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_whitespace_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_strip_text(apply):
    values = random_texts(text.WHITE_SPACE + "ab\u200b" * 5)
    assert apply(text.strip_text, [*values, None]) == [*map(str.strip, values), None]


def test_title_case(apply):
    values = [
        "o'vel-3rd",
        "NAVI-mumbai",
        "dELIVERED",
        *random_texts("aZé Ж-'3_\n霧ßǆ.$\\"),
    ]
    assert apply(text.title_case, [*values, None]) == [*map(str.title, values), None]


def test_email_validation(apply):
    values = ["a@b.co", "A+1@X.COM", "é_@ü-1.org", "a@b.co\n"]
    values += ["a@b.co\n\n", "a@b.co\r", "a@b.co.in", " a@b.co", "a@b.c"]
    values += [
        f"{user}@{domain}.org"
        for user, domain in zip(random_texts("a1_.+-é @"), random_texts("b-_.٣")[::-1])
    ]
    pattern = re.compile(r"[\w.+-]+@[\w-]+\.[A-Za-z]{2,}\n?")
    validated = apply(
        lambda value: text.null_unless_matches(value, text.EMAIL_PATTERN), values
    )
    assert validated == [
        value if pattern.fullmatch(value) else None for value in values
    ]


def test_parse_timestamp_accepts_only_valid_iso_dates(apply):
    valid = [
        "2020-02-29",
        "2023-03-04 05:06:07",
        "2023-03-04T23:59:59",
        "1678-01-01",
        "2261-12-31",
    ]
    invalid = [
        None,
        "",
        "2023",
        "2023-02-29",
        "2023-3-4",
        " 2023-03-04",
        "2023-03-04\n",
        "2023-03-04 24:00:00",
    ]
    invalid += [
        "2023-03-04 05:06",
        "2023-03-04T05:06:07Z",
        "2023-03-04 05:06:60",
        "1677-12-31",
        "9999-12-31",
        "17/03/2023",
    ]
    assert apply(dates.parse_timestamp, valid + invalid) == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(invalid),
    ]


def test_parse_timestamp_with_custom_format(apply):
    parsed = apply(
        lambda value: dates.parse_timestamp(value, "dd/MM/yyyy"),
        ["17/03/2023", "tbd", "31/12/9999", None],
    )
    assert parsed == [datetime(2023, 3, 17), None, None, None]


def test_tenure_rounds_down(apply):
    signups = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 12),
        datetime(2024, 1, 2),
        datetime(2024, 1, 2, 0, 0, 1),
    ]
    tenures = apply(
        lambda value: dates.tenure_days(value, date(2024, 1, 2)),
        [*signups, None],
        "timestamp_ntz",
    )
    assert tenures == [1, 0, 0, -1, None]


def test_calendar_parts_ignore_session_time_zone(spark):
    with settings(spark, NON_DEFAULT_SETTINGS):
        df = create_df(
            spark, [("2022-01-01",), ("2011-12-30 12:00:00",), ("tbd",)], "text string"
        )
        parts = collect_tuples(
            df.select(
                *dates.calendar_parts(dates.parse_timestamp(F.col("text"))).values()
            )
        )
    assert parts == [
        (2022, 1, 1, 52, "Saturday", "2022-01"),
        (2011, 12, 4, 52, "Friday", "2011-12"),
        (None,) * 6,
    ]


def test_age_group_upper_bound_is_inclusive(apply):
    groups = {
        9: "18-25",
        25: "18-25",
        25.5: "26-35",
        45: "36-45",
        60: "46-60",
        120: "60+",
    }
    groups |= dict.fromkeys([None, 0, 121])
    assert apply(bands.age_group, groups, "double") == list(groups.values())


def test_price_tier_upper_bound_is_exclusive(apply):
    tiers = {
        199.99: "Budget",
        200: "Mid-Range",
        1000: "Premium",
        5000: "Luxury",
        None: "Luxury",
    }
    assert apply(bands.price_tier, tiers, "double") == list(tiers.values())


def test_clip_preserves_nulls(apply):
    clipped = apply(
        lambda value: numbers.clip(numbers.nan_to_null(value), 0.0, 1.0),
        [-1, 0.5, 2, None, nan],
        "double",
    )
    assert clipped == [0, 0.5, 1, None, None]


def test_round_even_scales_before_rounding(apply):
    values = [
        0.125,
        0.135,
        1.005,
        1.015,
        -0.001,
        *(thousandths / 1000 for thousandths in range(-3000, 3000, 5)),
    ]
    assert apply(numbers.round_even, values, "double") == list(np.round(values, 2))


def test_full_discount_inflates_discount_amount(spark):
    df = create_df(
        spark,
        [(-100, 1), (300, 0.25), (None, 0.1), (5, None)],
        "revenue double, discount double",
    )
    amounts = df.select(money.discount_amount(F.col("revenue"), F.col("discount")))
    assert collect_tuples(amounts) == [(-1_000_000,), (100,), (None,), (None,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(2)
    amounts = [Decimal(rng.randint(-(10**11), 10**12)) / 1000 for _ in range(2000)]
    df = create_df(
        spark, zip([*map(float, amounts), None, nan]), "value double"
    ).repartition(partitions)
    value = F.col("value")
    assert collect_tuples(
        df.agg(money.exact_sum(value), money.count_amounts(value))
    ) == [(float(sum(amounts)), 2000)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_aggregates_do_not_drop_truncate_or_overflow(spark, ansi):
    cases = {
        (1e19, 5): (1e19, 1e19, 5e18),
        (1e19, 5, -1e19): (5, 5, 1.67),
        (5e18, 5e18): (1e19, 1e19, 5e18),
        (9e12, 9e12, 0.01): (18000000000000.01, 18000000000000.01, 6e12),
        (0.0049996,): (0.0049996, 0, 0),
        (0.004999999999999999,): (0.004999999999999999, 0, 0),
        (1.005, 1.005, 1.005): (3.015, 3.02, 1.01),
        (1e-20, 1e-20): (2e-20, 0, 0),
        (1e300, inf): (inf, inf, inf),
    }
    df = create_df(
        spark,
        [(n, value) for n, values in enumerate(cases) for value in values],
        "n int, value double",
    )
    total = money.exact_sum("value")
    count = money.count_amounts(F.col("value"))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        aggregates = df.groupBy("n").agg(
            total, money.round_to_cents(total), money.rounded_mean(total, count)
        )
        assert collect_tuples(aggregates.orderBy("n").drop("n")) == list(cases.values())


@pytest.mark.parametrize(
    "total, count",
    [("1.005", 1), ("-1.005", 1), ("0.01", 2), ("49999.99", 10**7), ("2", 3)],
)
def test_mean_is_rounded_once_half_away_from_zero(spark, total, count):
    mean = money.rounded_mean(F.lit(float(total)), F.lit(count).cast("bigint"))
    expected = (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert collect_tuples(spark.range(1).select(mean)) == [(float(expected),)]


def test_split_fields_round_trips_quoted_csv(apply):
    texts = random_texts('a,"\n\\ ', count=900, longest=5)
    records = [texts[start : start + 3] for start in range(0, 900, 3)] + [
        ['long "' * 50_000, "end"]
    ]

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert apply(csv_fields.split_fields, map(to_csv_line, records)) == records


def test_parses_numeric_csv_fields(apply):
    doubles = {"3": 3, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5, "1e1": 10, "1E-2": 0.01}
    doubles |= dict.fromkeys(
        ["", "NaN", "12,50", "two", "1d", "0x10", "Infinity", "\t1", "1\n", ".", "e5"]
    )
    assert apply(
        lambda field: csv_fields.parse_field(field, "double"), doubles
    ) == list(doubles.values())
    integers = {
        "3": 3,
        "3.0": 3,
        "1e1": 10,
        " -2 ": -2,
        "9007199254740993": 9007199254740993,
    }
    integers |= dict.fromkeys(
        ["2.5", "1e-30", "1e30", "1e999999999", "99999999999999999999", "NA"]
    )
    assert apply(
        lambda field: csv_fields.parse_field(field, "bigint"), integers
    ) == list(integers.values())


def test_null_tokens_match_exactly(apply):
    parsed = apply(
        lambda field: csv_fields.parse_field(field, "string"),
        [*csv_fields.NULL_TOKENS, "Na", " NA", " "],
    )
    assert parsed == [None] * len(csv_fields.NULL_TOKENS) + ["Na", " NA", " "]
