from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tierwise.functions.dates import (
    hour_start,
    timestamp_ntz_literal,
    whole_days_between,
)
from tierwise.functions.rounding import round_to_double, rounded_ratio
from tierwise.runtime import create_small_dataframe

amounts = st.decimals(-(10**20), 10**20, places=3) | st.integers(-40, 40).map(Decimal)


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(amounts, amounts), min_size=40, max_size=40))
@example(
    [(Decimal(num), Decimal(denom)) for num in (-3, 0, 1, 3) for denom in (-8, 0, 8)]
)
@example([(Decimal("125000000000.001"), Decimal(10**12))])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, pairs):
    df = create_small_dataframe(spark, pairs, "top decimal(38,3), bottom decimal(38,3)")
    ratios_df = df.select("*", rounded_ratio(df.top, df.bottom, 2))
    for num, denom, ratio in ratios_df.collect():
        assert ratio == (
            float(round(Fraction(num) / Fraction(denom), 2)) if denom else None
        )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (Decimal("2.675"), 2.68),
        (Decimal("-2.665"), -2.66),
        (0.12500000000000003, 0.12),
        (0.1250001, 0.13),
        (1e40, 1e40),
    ],
)
def test_rounds_half_to_even(spark, value, expected):
    assert evaluate(spark, round_to_double(lit(value), 2)) == expected


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2021-12-08 18:00:00", "2021-12-10 12:50:00", 1),
        ("2024-03-30 12:00:00", "2024-03-31 12:00:00", 1),
        ("2024-12-01 01:00:00", "2024-12-01 00:00:00", -1),
        ("2024-12-02 00:00:00", "2024-12-01 00:00:00", -1),
        (None, "2024-12-01 00:00:00", None),
    ],
)
def test_whole_days_between_floors_wall_clock_difference(spark, start, end, expected):
    assert (
        evaluate(
            spark,
            whole_days_between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            ),
        )
        == expected
    )


def test_hour_start_preserves_hour_in_dst_gap(spark):
    df = spark.range(1).select(
        timestamp_ntz_literal("2024-03-31 01:59:59").alias("moment")
    )
    assert df.select(hour_start("moment")).first()[0] == datetime(2024, 3, 31, 1)
