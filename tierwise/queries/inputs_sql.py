"""DuckDB reference SQL for the preprocessing steps shared across queries.

The SQL modules are reference implementations, written for simplicity rather than scalability.
Tests compare the Spark job outputs against them.
"""

from tierwise.schema import LINE_COLUMNS

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
IS_SERVICE = "coalesce(stock_code IN ('POST', 'DOT', 'C2', 'M', 'BANK CHARGES', 'D', 'CRUK', 'PADS'), false)"
IS_CANCELLATION = "coalesce(starts_with(invoice_id, 'C'), false)"
LINE_TOTAL = "quantity::DECIMAL(20, 0) * unit_price"


def divide_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for exact decimal division with half-even rounding; null for a zero divisor."""
    dividend = f"(({numerator})::DECIMAL(30, 6) * 1000000)::HUGEINT * {10**scale}"
    divisor = f"nullif((({denominator})::DECIMAL(30, 6) * 1000000)::HUGEINT, 0)"
    quotient = f"(abs({dividend}) // abs({divisor}))"
    remainder = f"(abs({dividend}) % abs({divisor}))"
    rounded = (
        f"{quotient} + (2 * {remainder} + {quotient} % 2 > abs({divisor}))::INTEGER"
    )
    return f"((({rounded}) * sign({dividend}) * sign({divisor}))::DOUBLE / {10**scale})"


def pennies(amount: str) -> str:
    """Build SQL that rounds an exact amount half-even to two decimal places."""
    return divide_half_even_sql(amount, "1", 2)


def build_clean_ctes(source: str, prefix: str = "") -> str:
    """Build the ``clean``, ``purchases`` and ``cancellations`` CTEs from lines with ``row_no``."""
    return f"""
{prefix}clean AS (
    SELECT min(row_no) AS row_no, {LINE_COLUMNS_SQL},
           {LINE_TOTAL} AS total_price, {IS_CANCELLATION} AS is_cancellation
    FROM {source} WHERE NOT {IS_SERVICE} AND unit_price > 0
    GROUP BY {LINE_COLUMNS_SQL}),
{prefix}purchases AS (SELECT * FROM {prefix}clean WHERE NOT is_cancellation),
{prefix}cancellations AS (SELECT * FROM {prefix}clean WHERE is_cancellation)"""


def build_rfm_ctes(prefix: str = "", snapshot: str | None = None) -> str:
    """Build the ``buyers`` (all purchasing customers) and ``rfm`` (net spend >= 0.01) CTEs."""
    snapshot = (
        snapshot
        or f"(SELECT max(invoice_date) + INTERVAL 24 HOUR FROM {prefix}purchases)"
    )
    return f"""
{prefix}buyers AS (
    SELECT customer_id, recency, frequency, gross_monetary, coalesce(refunded, 0) AS refunds,
           gross_monetary - coalesce(refunded, 0) AS monetary, refunded IS NOT NULL AS has_refunds
    FROM (SELECT customer_id,
                 floor((epoch_us({snapshot}) - epoch_us(max(invoice_date))) / 86400e6)::BIGINT
                     AS recency,
                 count(DISTINCT invoice_id) AS frequency,
                 coalesce(sum(total_price), 0) AS gross_monetary
          FROM {prefix}purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
    LEFT JOIN (SELECT customer_id, abs(coalesce(sum(total_price), 0)) AS refunded
               FROM {prefix}cancellations GROUP BY customer_id) USING (customer_id)),
{prefix}rfm AS (
    SELECT * EXCLUDE (has_refunds), monetary::DOUBLE / nullif(frequency, 0) AS avg_order_value,
           ln(CASE WHEN recency >= 0 THEN 1 + recency END) AS recency_log,
           ln(1 + frequency) AS frequency_log, ln(1 + monetary::DOUBLE) AS monetary_log
    FROM {prefix}buyers WHERE monetary >= 0.01)"""


def build_ratings_ctes(prefix: str = "") -> str:
    """Build the ``ratings`` CTE."""

    def count_quartiles_below(column: str) -> str:
        return " + ".join(
            f"(quantile_cont({column}::DECIMAL(30, 3) * 1000::DOUBLE, {quantile}) OVER ()"
            f" < {column}::DECIMAL(30, 3) * 1000::DOUBLE)::INTEGER"
            for quantile in (0.25, 0.5, 0.75)
        )

    return f"""
{prefix}ratings AS (
    SELECT * EXCLUDE (country, season), r_score + f_score + m_score AS rfm_score, country,
           coalesce(country = 'United Kingdom', false)::INTEGER AS is_uk,
           {divide_half_even_sql("season", "gross_monetary", 4)} AS q4_spend_share
    FROM (SELECT *,
                 5 * rank() OVER (ORDER BY recency DESC) / count(*) OVER () AS recency_rating,
                 5 * rank() OVER (ORDER BY frequency) / count(*) OVER () AS frequency_rating,
                 5 * rank() OVER (ORDER BY monetary) / count(*) OVER () AS monetary_rating,
                 4 - ({count_quartiles_below("recency")}) AS r_score,
                 greatest(1, ceil(4 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                                  / greatest(count(*) OVER () - 1, 1)))::INTEGER AS f_score,
                 1 + {count_quartiles_below("monetary")} AS m_score
          FROM {prefix}rfm WHERE recency IS NOT NULL)
    JOIN (SELECT customer_id, arg_min(country, row_no) FILTER (country IS NOT NULL) AS country,
                 coalesce(sum(total_price) FILTER (month(invoice_date) >= 9), 0) AS season
          FROM {prefix}purchases GROUP BY customer_id) USING (customer_id))"""


def unpivot_sql(
    source: str, *columns: str, keys: str = "", kind: str = "DECIMAL(30, 6)"
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``attribute`` and ``value``."""
    selects = (
        f"SELECT {keys} '{column}' AS attribute, {column}::{kind} AS value FROM {source}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def quartiles_sql(source: str, keys: str = "attribute") -> str:
    """Build a subquery that computes quartiles ``q1``, ``q2`` and ``q3`` of ``value`` per key."""
    quartiles = ", ".join(
        f"""sorted[1 + {q} * (n - 1) // 4] * (4 - {q} * (n - 1) % 4)::INTEGER * 0.25
            + sorted[1 + ({q} * (n - 1) + 3) // 4] * ({q} * (n - 1) % 4)::INTEGER * 0.25 AS q{q}"""
        for q in (1, 2, 3)
    )
    return f"""(
    SELECT {keys}, {quartiles}
    FROM (SELECT {keys}, count(value) AS n,
                 list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted
          FROM {source} GROUP BY {keys}))"""


def box_stats_sql(source: str, keys: str = "attribute") -> str:
    """Build a query that computes box plot statistics of ``value`` per key."""
    return f"""
SELECT {keys}, count(*) AS customers, q1::DOUBLE AS q1, q2::DOUBLE AS median, q3::DOUBLE AS q3,
       least(q1, min(value) FILTER (2 * value >= 5 * q1 - 3 * q3))::DOUBLE AS whisker_low,
       greatest(q3, max(value) FILTER (2 * value <= 5 * q3 - 3 * q1))::DOUBLE AS whisker_high,
       count(*) FILTER (2 * value < 5 * q1 - 3 * q3) AS outliers_low,
       count(*) FILTER (2 * value > 5 * q3 - 3 * q1) AS outliers_high
FROM {source} JOIN {quartiles_sql(source, keys)} USING ({keys})
WHERE value IS NOT NULL GROUP BY {keys}, q1, q2, q3"""


def profile(source: str, keys: str, window_spec: str = "") -> str:
    """Build a query for 13 metrics per group of rated customers; shares use ``window_spec``."""
    return f"""
SELECT {keys}, n AS customers, {divide_half_even_sql("100 * n", "everyone", 1)} AS customer_pct,
       {divide_half_even_sql("days", "n", 1)} AS mean_recency, {divide_half_even_sql("visits", "n", 2)} AS mean_frequency,
       {divide_half_even_sql("spend", "n", 2)} AS mean_monetary,
       round_even(round(100 * order_value, 7), 0) / 100 AS mean_aov,
       {divide_half_even_sql("score", "n", 2)} AS mean_rfm_score, {divide_half_even_sql("100 * home", "n", 1)} AS uk_pct,
       visits::BIGINT AS transactions, shown::DOUBLE AS revenue,
       {divide_half_even_sql("100 * shown", f"sum(shown) OVER ({window_spec})", 1)} AS revenue_pct,
       {divide_half_even_sql("shown", "n", 2)} AS arpc, {divide_half_even_sql("shown", "visits", 2)} AS arpt
FROM (SELECT {keys}, count(*) AS n, sum(count(*)) OVER ({window_spec}) AS everyone,
             sum(recency) AS days, sum(frequency) AS visits, sum(monetary) AS spend,
             avg(avg_order_value) AS order_value, sum(rfm_score) AS score, sum(is_uk) AS home,
             {pennies("sum(monetary)")}::DECIMAL(26, 2) AS shown
      FROM {source} GROUP BY {keys})
WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))}"""


RFM_AS_DOUBLES = """* REPLACE (gross_monetary::DOUBLE AS gross_monetary, refunds::DOUBLE AS refunds,
    monetary::DOUBLE AS monetary)"""

CLEAN_CTES = build_clean_ctes("invoice_lines")
RFM_CTES = f"{CLEAN_CTES}, {build_rfm_ctes()}"
RATINGS_CTES = f"{RFM_CTES}, {build_ratings_ctes()}"
TIER_CTES = f"""{RATINGS_CTES},
members AS (
    SELECT *, avg(rfm_score) OVER (PARTITION BY scheme, group_no) AS group_mean_score
    FROM (SELECT DISTINCT * FROM account_groups) JOIN ratings USING (customer_id)),
banded AS (
    SELECT *, CASE
        WHEN rank() OVER (PARTITION BY scheme ORDER BY group_mean_score, group_no DESC) = 1
            THEN 'Bronze'
        WHEN rank() OVER (PARTITION BY scheme ORDER BY group_mean_score DESC, group_no) = 1
            THEN 'Gold'
        ELSE 'Silver' END AS segment
    FROM members)"""
