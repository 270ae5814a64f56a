"""DuckDB reference SQL defining the expected results of the trading queries."""

from tierwise.queries.inputs_sql import (
    CLEAN_CTES,
    RFM_CTES,
    divide_half_even_sql,
    pennies,
)
from tierwise.queries.profiles_sql import cells, build_histogram_sql

_AMOUNT = "coalesce(sum(total_price), 0)"

_PERIODS = f"""{CLEAN_CTES},
weekdays AS (
    SELECT number, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][number] AS day,
           count(DISTINCT invoice_id) AS transactions, count(row_no) AS line_items,
           {_AMOUNT} AS amount
    FROM range(1, 8) AS week(number) LEFT JOIN purchases ON isodow(invoice_date) = number
    GROUP BY number),
hours AS (
    SELECT hour(invoice_date)::INTEGER AS hour, count(DISTINCT invoice_id) AS transactions,
           {_AMOUNT} AS amount
    FROM purchases WHERE invoice_date IS NOT NULL GROUP BY 1)"""

_RATIOS = f"""{RFM_CTES},
ratios AS (
    SELECT customer_id, gross_monetary::DOUBLE AS gross, refunds::DOUBLE AS refunds,
           refunds::DOUBLE / nullif(gross_monetary, 0)::DOUBLE AS refund_ratio
    FROM buyers WHERE has_refunds)"""

PRODUCTS = f"""
spellings AS (
    SELECT stock_code, description, count(*) AS n
    FROM purchases WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
codes AS (
    SELECT * REPLACE (coalesce(refunded, 0) AS refunded, coalesce(variants, 0) AS variants)
    FROM (SELECT stock_code, count(*) AS line_items, coalesce(sum(quantity), 0)::BIGINT AS units,
                 {_AMOUNT} AS sold, count(DISTINCT customer_id) AS customers,
                 sum(unit_price) AS prices
          FROM purchases WHERE stock_code IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT stock_code, first(description ORDER BY n DESC, description) AS description,
                      count(*) AS variants
               FROM spellings GROUP BY 1) USING (stock_code)
    LEFT JOIN (SELECT stock_code, abs({_AMOUNT}) AS refunded FROM cancellations GROUP BY 1)
        USING (stock_code)),
bestsellers AS (
    SELECT stock_code, position::INTEGER AS position, description, line_items, units, revenue,
           customers, {divide_half_even_sql("prices", "line_items", 2)} AS avg_unit_price, refunds,
           round(revenue - refunds, 2) AS net_revenue,
           {divide_half_even_sql("100 * revenue::DECIMAL(20, 2)", "overall", 2)} AS revenue_pct
    FROM (SELECT *, row_number() OVER (ORDER BY sold DESC, stock_code) AS position,
                 {pennies("sold")} AS revenue, {pennies("refunded")} AS refunds,
                 (SELECT {_AMOUNT} FROM purchases) AS overall
          FROM codes)
    WHERE position <= 10)"""

MONTHLY_REVENUE = f"""
WITH {CLEAN_CTES},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM purchases)
SELECT strftime(first_day, '%Y-%m') AS month, {pennies(_AMOUNT)} AS revenue,
       count(DISTINCT invoice_id) AS invoices
FROM months LEFT JOIN purchases ON date_trunc('month', invoice_date) = first_day GROUP BY 1"""

WEEKDAY_PROFILE = f"""
WITH {_PERIODS}
SELECT day, transactions, line_items, {pennies("amount")} AS revenue,
       coalesce({divide_half_even_sql("amount", "transactions", 2)}, 0) AS revenue_per_txn,
       {divide_half_even_sql("100 * amount", "sum(amount) OVER ()", 1)} AS revenue_pct
FROM weekdays"""

HOURLY_PROFILE = f"""
WITH {_PERIODS}
SELECT hour, transactions, {pennies("amount")} AS revenue,
       {divide_half_even_sql("amount", "transactions", 2)} AS revenue_per_txn,
       {divide_half_even_sql("100 * amount", "sum(amount) OVER ()", 1)} AS revenue_pct
FROM hours"""

TRADING_PEAKS = f"""
WITH {_PERIODS},
best_day AS (
    SELECT * FROM weekdays WHERE EXISTS (SELECT 1 FROM hours) ORDER BY amount DESC, number LIMIT 1),
best_hour AS (SELECT * FROM hours ORDER BY transactions DESC, hour LIMIT 1)
SELECT (SELECT day FROM best_day) AS peak_day,
       (SELECT {pennies("amount")} FROM best_day) AS peak_day_revenue,
       (SELECT hour FROM best_hour) AS peak_hour,
       (SELECT transactions FROM best_hour) AS peak_hour_transactions,
       (SELECT coalesce(list(day ORDER BY number), []) FROM weekdays WHERE transactions = 0)
           AS days_absent"""

CANCELLATION_SUMMARY = f"""
WITH {_RATIOS},
overall AS (
    SELECT count(*) FILTER (is_cancellation) AS cancellation_lines,
           count(*) FILTER (NOT is_cancellation) AS purchase_lines,
           coalesce(sum(abs(total_price)) FILTER (is_cancellation), 0) AS refund,
           coalesce(sum(total_price) FILTER (NOT is_cancellation), 0) AS gross
    FROM clean)
SELECT cancellation_lines, purchase_lines, {pennies("refund")} AS refund_value,
       {pennies("gross")} AS gross_revenue, {pennies("gross - refund")} AS net_revenue,
       {divide_half_even_sql("100 * refund", "gross - refund", 2)} AS overstatement_pct,
       (SELECT count(*) FROM ratios) AS customers_with_cancellation,
       (SELECT count(*) FROM buyers) AS customers_total,
       (SELECT round_even(round(1000 * median(refund_ratio), 8), 0) / 10 FROM ratios)
           AS median_refund_ratio_pct,
       (SELECT count(*) FROM ratios WHERE refund_ratio > 0.5) AS customers_refund_over_50pct,
       (SELECT count(*) FROM ratios WHERE refund_ratio >= 1) AS customers_net_nonpositive
FROM overall"""

REFUND_RATIOS = f"WITH {_RATIOS} SELECT * FROM ratios"

REFUND_RATIO_HISTOGRAM = f"""
WITH {_RATIOS},
percents AS (
    SELECT '' AS attribute, 100 * refund_ratio AS value FROM ratios WHERE refund_ratio <= 1)
SELECT * EXCLUDE (attribute) FROM ({build_histogram_sql("percents", "customers", "1e-11")})"""

MONTHLY_REFUNDS = f"""
WITH {CLEAN_CTES}
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS cancellation_lines,
       {pennies(f"abs({_AMOUNT})")} AS refund_value
FROM cancellations WHERE invoice_date IS NOT NULL GROUP BY 1"""

TOP_PRODUCTS = f"WITH {CLEAN_CTES}, {PRODUCTS} SELECT * FROM bestsellers"

DESCRIPTION_VARIANTS = f"""
WITH {CLEAN_CTES}, {PRODUCTS}
SELECT stock_code, count(*) AS variants,
       string_agg(description || ' (x' || n || ')', ' | ' ORDER BY n DESC, description)
           AS descriptions
FROM spellings GROUP BY stock_code HAVING variants >= 2
ORDER BY variants DESC, stock_code LIMIT 10"""

DESCRIPTION_CONSISTENCY = f"""
WITH {CLEAN_CTES}, {PRODUCTS}
SELECT count(*) AS stock_codes, count(*) FILTER (variants > 1) AS codes_with_multiple_descriptions,
       {divide_half_even_sql("100 * codes_with_multiple_descriptions", "stock_codes", 1)}
           AS codes_with_multiple_pct,
       max(variants) AS max_descriptions_on_one_code,
       (SELECT count(*) FROM (SELECT 1 FROM spellings GROUP BY description HAVING count(*) > 1))
           AS descriptions_on_multiple_codes,
       (SELECT {divide_half_even_sql("coalesce(sum(revenue_pct), 0)", "1", 1)} FROM bestsellers)
           AS top_n_revenue_pct
FROM codes"""

PRODUCT_NET_RANKING = f"""
WITH {CLEAN_CTES}, {PRODUCTS}
SELECT stock_code, description, sold::DOUBLE AS revenue, refunded::DOUBLE AS refunds,
       (sold - refunded)::DOUBLE AS net_revenue, rank() OVER (ORDER BY sold DESC) AS gross_rank,
       rank() OVER (ORDER BY sold - refunded DESC) AS net_rank
FROM codes"""

PRODUCT_CODE_FAMILIES = f"""
WITH RECURSIVE {CLEAN_CTES}, {PRODUCTS},
links AS (
    SELECT spellings.stock_code AS one, codes.stock_code AS other
    FROM spellings JOIN codes USING (description)),
both_ways AS (SELECT one, other FROM links UNION ALL SELECT other, one FROM links),
reachable(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT stock_code, other FROM reachable JOIN both_ways ON one = relative)
SELECT stock_code, family, count(*) OVER (PARTITION BY family) AS family_size,
       (sum(sold) OVER (PARTITION BY family))::DOUBLE AS family_revenue
FROM (SELECT stock_code, min(relative) AS family FROM reachable GROUP BY 1)
JOIN codes USING (stock_code)"""

_REVENUE = ("revenue", "revenue_per_txn", "revenue_pct")
_REFUND_MEASURES = (
    *(
        "cancellation_lines",
        "purchase_lines",
        "refund_value",
        "gross_revenue",
        "net_revenue",
    ),
    *("overstatement_pct", "customers_with_cancellation", "customers_total"),
    *(
        "median_refund_ratio_pct",
        "customers_refund_over_50pct",
        "customers_net_nonpositive",
    ),
)
_PRODUCT_MEASURES = (
    *("position", "line_items", "units", "revenue", "customers", "avg_unit_price"),
    *("refunds", "net_revenue", "revenue_pct"),
)
_CONSISTENCY_MEASURES = (
    *("stock_codes", "codes_with_multiple_descriptions", "codes_with_multiple_pct"),
    *(
        "max_descriptions_on_one_code",
        "descriptions_on_multiple_codes",
        "top_n_revenue_pct",
    ),
)
TRADING_REPORT = " UNION ALL ".join(
    [
        cells(
            "weekday_profile",
            WEEKDAY_PROFILE,
            "day",
            ("transactions", "line_items", *_REVENUE),
        ),
        cells("hourly_profile", HOURLY_PROFILE, "hour", ("transactions", *_REVENUE)),
        cells("cancellation_summary", CANCELLATION_SUMMARY, "'all'", _REFUND_MEASURES),
        cells(
            "top_products",
            TOP_PRODUCTS,
            "stock_code",
            _PRODUCT_MEASURES,
            ("description",),
        ),
        cells(
            "description_variants",
            DESCRIPTION_VARIANTS,
            "stock_code",
            ("variants",),
            ("descriptions",),
        ),
        cells(
            "description_consistency",
            DESCRIPTION_CONSISTENCY,
            "'all'",
            _CONSISTENCY_MEASURES,
        ),
        cells(
            "days_absent",
            f"{WEEKDAY_PROFILE} WHERE transactions = 0",
            "day",
            ("transactions",),
        ),
    ]
)
