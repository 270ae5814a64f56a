"""DuckDB reference SQL defining the expected results of the profiling queries."""

from tierwise.queries.inputs_sql import (
    CLEAN_CTES,
    RFM_CTES,
    box_stats_sql,
    divide_half_even_sql,
    pennies,
    unpivot_sql,
    quartiles_sql,
)

_LINE_MEASURES = ("quantity", "unit_price", "total_price")
_MEASURES = ("recency", "frequency", "monetary")
_CUSTOMER_MEASURES = (*_MEASURES, "avg_order_value")
_LOGS = ("frequency_log", "monetary_log")
_CATEGORICAL_COLUMNS = (
    "invoice_id",
    "stock_code",
    "description",
    "customer_id",
    "country",
)
_STATISTICS = ("count", "mean", "median", "std", "min", "p25", "p50", "p75", "max")


def _round_two_decimals(estimate: str) -> str:
    return f"round_even(round(100 * ({estimate})::DOUBLE, 7), 0) / 100"


def build_exact_summary_sql(source: str, *columns: str) -> str:
    """Build SQL for summary statistics of integer or decimal columns."""
    values_sql = unpivot_sql(source, *columns)
    return _build_summary_sql(
        values_sql,
        columns,
        pennies,
        divide_half_even_sql("sum(value)", "count(value)", 2),
    )


def _build_summary_sql(
    values_sql: str, columns: tuple[str, ...], round_fn, mean_sql: str
) -> str:
    return f"""
SELECT attribute, count(value) AS count, {mean_sql} AS mean, {round_fn("q2")} AS median,
       {_round_two_decimals("stddev_samp(value)")} AS std, {round_fn("min(value)")} AS min,
       {round_fn("q1")} AS p25, {round_fn("q2")} AS p50, {round_fn("q3")} AS p75,
       {round_fn("max(value)")} AS max
FROM unnest({list(columns)}) AS attributes(attribute)
LEFT JOIN {values_sql} USING (attribute) LEFT JOIN {quartiles_sql(values_sql)} USING (attribute)
GROUP BY attribute, q1, q2, q3"""


def build_histogram_sql(values_sql: str, count_alias: str, tolerance: str = "0") -> str:
    """Build SQL for 40 bins per attribute; values snap to edges within ``tolerance`` bin widths."""
    return f"""
SELECT attribute, bin::INTEGER AS bin, low + (bin - 1) * (high - low)::DOUBLE / 40 AS lower_edge,
       low + bin * (high - low)::DOUBLE / 40 AS upper_edge,
       count(*) FILTER (40 * (value - low) >= (bin::INTEGER - 1 - {tolerance}) * (high - low)
           AND (bin = 40 OR 40 * (value - low) < (bin::INTEGER - {tolerance}) * (high - low)))
           AS {count_alias}
FROM (SELECT attribute, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
             max(value) + if(min(value) = max(value), 0.5, 0) AS high, unnest(range(1, 41)) AS bin
      FROM {values_sql} GROUP BY attribute HAVING count(value) > 0)
JOIN {values_sql} USING (attribute) GROUP BY attribute, bin, low, high"""


def cells(
    report_name: str,
    query: str,
    key_expr: str,
    numeric_cols: tuple[str, ...],
    text_cols: tuple = (),
) -> str:
    """Build SQL that unpivots a report into one row per item and measure."""
    structs = [
        f"{{measure: '{c}', number: {c}::DOUBLE, label: NULL::VARCHAR}}"
        for c in numeric_cols
    ]
    structs += [
        f"{{measure: '{c}', number: NULL::DOUBLE, label: {c}}}" for c in text_cols
    ]
    return f"""
SELECT '{report_name}' AS report, {key_expr}::VARCHAR AS item,
       unnest([{", ".join(structs)}], recursive := true)
FROM ({query})"""


NUMERIC_SUMMARY_TRANSACTIONS = (
    f"WITH {CLEAN_CTES} {build_exact_summary_sql('purchases', *_LINE_MEASURES)}"
)

_ORDER_VALUES = unpivot_sql("rfm", "avg_order_value", kind="DOUBLE")
NUMERIC_SUMMARY_RFM = f"""
WITH {RFM_CTES} {build_exact_summary_sql("rfm", *_MEASURES)}
UNION ALL {_build_summary_sql(_ORDER_VALUES, ("avg_order_value",), _round_two_decimals, _round_two_decimals("avg(value)"))}"""

CATEGORICAL_PROFILE = f"""
WITH {CLEAN_CTES},
counts AS (
    SELECT attribute, value, count(*) AS n
    FROM {unpivot_sql("purchases", *_CATEGORICAL_COLUMNS, kind="VARCHAR")} GROUP BY attribute, value)
SELECT attribute, count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS most_frequent,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS most_frequent_count,
       {divide_half_even_sql("100 * most_frequent_count", "sum(n)", 1)} AS most_frequent_pct,
       coalesce(max(n) FILTER (value IS NULL), 0) AS missing
FROM unnest({list(_CATEGORICAL_COLUMNS)}) AS attributes(attribute) LEFT JOIN counts USING (attribute)
GROUP BY attribute"""

TOP_VALUES = f"""
WITH {CLEAN_CTES}
SELECT attribute,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value)::INTEGER
           AS position,
       value, count(*) AS line_items
FROM {unpivot_sql("purchases", "country", "description", kind="VARCHAR")}
WHERE value IS NOT NULL GROUP BY attribute, value
QUALIFY position <= if(attribute = 'country', 10, 15)"""

HOME_MARKET_SHARE = f"""
WITH {CLEAN_CTES}
SELECT count(*) AS purchase_lines, count(*) FILTER (country = 'United Kingdom') AS uk_lines,
       {divide_half_even_sql("100 * uk_lines", "purchase_lines", 1)} AS uk_share_pct
FROM purchases"""


def _build_correlation_row_sql(row: str) -> str:
    corr_exprs = ", ".join(
        f"""CASE WHEN count(DISTINCT rfm.{row}) FILTER (rfm.{column} IS NOT NULL) > 1
                  AND count(DISTINCT rfm.{column}) FILTER (rfm.{row} IS NOT NULL) > 1
            THEN {_round_two_decimals(f"corr(rfm.{row}, rfm.{column})")} END AS {column}"""
        for column in _CUSTOMER_MEASURES
    )
    return f"SELECT '{row}' AS attribute, {corr_exprs} FROM rfm"


RFM_CORRELATION = f"WITH {RFM_CTES} {' UNION ALL '.join(map(_build_correlation_row_sql, _CUSTOMER_MEASURES))}"

PURCHASE_HISTOGRAMS = f"WITH {CLEAN_CTES} {build_histogram_sql(unpivot_sql('purchases', *_LINE_MEASURES), 'lines')}"

RFM_HISTOGRAMS = f"""
WITH {RFM_CTES} {build_histogram_sql(unpivot_sql("rfm", *_MEASURES), "customers")}
UNION ALL {build_histogram_sql(unpivot_sql("rfm", *_LOGS, kind="DOUBLE"), "customers", "1e-11")}"""

DENSITY_CURVES = f"""
WITH {RFM_CTES},
observed AS (
    SELECT * FROM {unpivot_sql("purchases", *_LINE_MEASURES, kind="DOUBLE")}
    UNION ALL SELECT * FROM {unpivot_sql("rfm", *_MEASURES, *_LOGS, kind="DOUBLE")}),
grid AS (
    SELECT *, low + (point - 1) * span / 199 AS x
    FROM (SELECT attribute, count(value) AS n, min(value) AS low, max(value) - min(value) AS span,
                 stddev_samp(value) * pow(count(value), -0.2) AS bandwidth,
                 unnest(range(1, 201)) AS point
          FROM observed GROUP BY attribute HAVING count(DISTINCT value) > 1)),
curve AS (
    SELECT attribute, point, x, bandwidth, n, span,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid JOIN observed USING (attribute) GROUP BY attribute, point, x, bandwidth, n, span)
SELECT attribute, point::INTEGER AS point, x, bandwidth, if(height < 1e-15, 0, height) AS density,
       density * n * span / 40 AS scaled_count
FROM curve"""

RFM_BOX_STATS = f"WITH {RFM_CTES} {box_stats_sql(unpivot_sql('rfm', *_MEASURES))}"

_OUTLIER_FLAGS = ", ".join(
    f"""(SELECT count(*) FROM quartiles WHERE attribute = '{measure}'
         AND 2 * {measure} NOT BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1)::INTEGER
        AS {measure}_outlier""" for measure in _MEASURES
)
RFM_OUTLIER_FLAGS = f"""
WITH {RFM_CTES}, quartiles AS {quartiles_sql(unpivot_sql("rfm", *_MEASURES))}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, {_OUTLIER_FLAGS} FROM rfm"""

PROFILE_REPORT = " UNION ALL ".join(
    [
        cells(
            "numeric_summary_transactions",
            NUMERIC_SUMMARY_TRANSACTIONS,
            "attribute",
            _STATISTICS,
        ),
        cells("numeric_summary_rfm", NUMERIC_SUMMARY_RFM, "attribute", _STATISTICS),
        cells("rfm_correlation", RFM_CORRELATION, "attribute", _CUSTOMER_MEASURES),
        cells(
            "categorical_profile",
            CATEGORICAL_PROFILE,
            "attribute",
            ("distinct_values", "most_frequent_count", "most_frequent_pct", "missing"),
            ("most_frequent",),
        ),
    ]
)
