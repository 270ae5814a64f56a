import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tierwise.operators.totals import (
    top_rows,
    with_global_row_number,
    with_ranks,
    with_running_total,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def table():
    """Build skewed data with most rows in one group and a third sharing the same value."""
    rng = np.random.default_rng(0)
    columns = {
        "id": np.arange(900),
        "group": rng.choice(["hot", "a", "b"], 900, p=[0.9, 0.09, 0.01]),
        "value": np.where(np.arange(900) % 3, rng.integers(-99, 99, 900), 7),
        "n": rng.integers(0, 5, 900),
    }
    return pd.DataFrame(columns)


@pytest.fixture
def frame(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table)).repartition(5)


def collect_by_id(df):
    return df.toArrow().sort_by("id").to_pandas()


def test_running_totals_accumulate_across_range_partitions(frame, table):
    result = collect_by_id(with_running_total(frame, ["id"], ["group"]))
    grouped_counts = table.groupby("group")["n"]
    assert result["before"].tolist() == (grouped_counts.cumsum() - table["n"]).tolist()
    assert result["total"].tolist() == grouped_counts.transform("sum").tolist()


def test_global_row_number_breaks_ties_by_secondary_sort_key(frame, table):
    result = collect_by_id(with_global_row_number(frame, ["value", "id"], "place"))
    assert result["place"].tolist() == table["value"].rank(method="first").tolist()


def test_ties_share_the_lowest_rank(frame, table):
    result = collect_by_id(
        with_ranks(frame, rising=col("value"), falling=-col("value"))
    )
    assert result["rising"].tolist() == table["value"].rank(method="min").tolist()
    assert result["falling"].tolist() == (-table["value"]).rank(method="min").tolist()


def test_top_rows_applies_limit_per_group(frame, table):
    result = collect_by_id(top_rows(frame, ["value", "id"], 3, ["group"]))
    expected = table.sort_values(["value", "id"]).groupby("group").head(3)
    assert result["id"].tolist() == sorted(expected["id"])
