import random
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from tests.comparing import index_by_key
from tests.sample_data import make_invoice_lines, line
from tierwise.operators.cleaning import clean_lines
from tierwise.operators.ratings import rate_lines, rate_on_scale, build_rating_scale
from tierwise.runtime import create_small_dataframe
from tierwise.settings import TradeRules


def compute_ratings(spark, customers):
    """Compute customer ratings from (days since last purchase, invoice count, spend) tuples."""
    lines = [
        line(
            str(invoice_id),
            quantity=0 if invoice_id else spend,
            when=datetime(2024, 6, 1) - timedelta(days=recency_days),
            price="1",
            customer=customer_id,
        )
        for customer_id, (recency_days, invoice_count, spend) in enumerate(customers)
        for invoice_id in range(invoice_count)
    ]
    ratings_df = rate_lines(clean_lines(make_invoice_lines(spark, lines))).table
    return ratings_df.toArrow().sort_by("customer_id").to_pandas()


@pytest.mark.parametrize("size", [41, 42, 43, 44])
def test_ratings_and_scores_match_pandas(spark, many_partitions, size):
    randint = random.Random(size).randint
    ratings_pdf = compute_ratings(
        spark, [(randint(0, 12), randint(1, 3), randint(1, 15)) for _ in range(size)]
    )
    recency = ratings_pdf.recency
    frequency = ratings_pdf.frequency
    spend = ratings_pdf.monetary.astype(float)
    for metric, sort_key in {
        "recency": -recency,
        "frequency": frequency,
        "monetary": spend,
    }.items():
        expected = sort_key.rank(method="min") / size * 5
        assert ratings_pdf[f"{metric}_rating"].tolist() == pytest.approx(
            expected.tolist()
        )
    assert (4 - ratings_pdf.r_score).tolist() == pd.qcut(
        recency, 4, labels=False
    ).tolist()
    assert (ratings_pdf.m_score - 1).tolist() == pd.qcut(
        spend, 4, labels=False
    ).tolist()
    frequency_sort_key = frequency * size + ratings_pdf.customer_id
    assert (ratings_pdf.f_score - 1).tolist() == pd.qcut(
        frequency_sort_key, 4, labels=False
    ).tolist()


@pytest.mark.parametrize(
    ("size", "f_scores"), [(1, [1]), (2, [1, 4]), (6, [1, 1, 2, 3, 4, 4])]
)
def test_tied_customers_differ_only_in_frequency_score(spark, size, f_scores):
    ratings_pdf = compute_ratings(spark, [(3, 1, 10)] * size)
    assert ratings_pdf.f_score.tolist() == f_scores
    assert set(
        zip(ratings_pdf.r_score, ratings_pdf.m_score, ratings_pdf.monetary_rating)
    ) == {(4, 1, 5 / size)}


def test_applies_custom_trade_rules(spark):
    rules = TradeRules(("FEE",), "R", Decimal(6), "France", (1,))
    lines = [
        line("C1", "POST", quantity=3, country="France"),
        line("R1", quantity=-1),
        line("2", "FEE"),
        line("3", customer=2),
    ]
    ratings_df = rate_lines(
        clean_lines(make_invoice_lines(spark, lines), rules=rules), rules=rules
    ).table
    assert ratings_df.select("monetary", "is_uk", "q4_spend_share").collect() == [
        (10, 1, 1.0)
    ]


def test_new_customers_are_rated_on_fixed_scale(spark, many_partitions):
    def make_customers_df(*values):
        schema = "customer_id long, recency long, frequency long, monetary long"
        return create_small_dataframe(spark, [(value,) * 4 for value in values], schema)

    scale = build_rating_scale(make_customers_df(1, 1, 3, 5))
    ratings = index_by_key(
        rate_on_scale(make_customers_df(0, 1, 2, 5, 9), scale, 4), "customer_id"
    )
    assert [ratings[c]["monetary_rating"] for c in (0, 1, 2, 5, 9)] == [
        1.25,
        1.25,
        3.75,
        5,
        5,
    ]
    assert [ratings[c]["recency_rating"] for c in (0, 1, 2, 5, 9)] == [
        5,
        3.75,
        3.75,
        1.25,
        1.25,
    ]
