"""DuckDB reference SQL for the customer queries."""

from tierwise.queries.inputs_sql import (
    CLEAN_CTES,
    RATINGS_CTES,
    RFM_CTES,
    RFM_AS_DOUBLES,
    build_clean_ctes,
    build_rfm_ctes,
    profile,
    build_ratings_ctes,
)

EXCLUDED_CTES = f"""{RFM_CTES},
left_out AS (
    SELECT customer_id,
           coalesce(sum(total_price) FILTER (NOT is_cancellation), 0) AS gross_monetary,
           abs(coalesce(sum(total_price) FILTER (is_cancellation), 0)) AS refunds,
           gross_monetary - refunds AS monetary,
           CASE WHEN bool_and(is_cancellation) THEN 'refund_only'
                WHEN monetary < 0.01 THEN 'net_nonpositive' ELSE 'undated' END AS reason
    FROM clean ANTI JOIN (SELECT customer_id FROM rfm WHERE recency IS NOT NULL) USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

CUSTOMER_RFM = f"WITH {RFM_CTES} SELECT {RFM_AS_DOUBLES} FROM rfm"

RFM_AT_SNAPSHOT = f"""
WITH {CLEAN_CTES}, {build_rfm_ctes(snapshot="TIMESTAMP '2024-12-01 00:00:00'")}
SELECT {RFM_AS_DOUBLES} FROM rfm"""

RFM_RUN_SUMMARY = f"""
WITH {RFM_CTES}
SELECT max(invoice_date) + INTERVAL 24 HOUR AS snapshot, snapshot::DATE AS snapshot_date,
       count(DISTINCT customer_id) AS purchasing_customers,
       (SELECT count(*) FROM rfm) AS n_customers,
       (SELECT count(*) FROM buyers WHERE monetary < 0.01) AS dropped_net_nonpositive_customers
FROM purchases"""

EXCLUDED_CUSTOMERS = f"""
WITH {EXCLUDED_CTES}
SELECT {RFM_AS_DOUBLES}
FROM (SELECT customer_id, reason, gross_monetary, refunds, monetary FROM left_out)"""

CUSTOMER_RATINGS = f"WITH {RATINGS_CTES} SELECT {RFM_AS_DOUBLES} FROM ratings"

MONTHLY_RFM_HISTORY = f"""
WITH {CLEAN_CTES},
months AS (
    SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month,
           date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS cutoff
    FROM purchases),
standings AS (
    SELECT month, customer_id,
           (epoch_us(cutoff) - epoch_us(max(invoice_date) FILTER (NOT is_cancellation)))
               // 86400000000 AS recency,
           count(DISTINCT invoice_id) FILTER (NOT is_cancellation) AS frequency,
           coalesce(sum(total_price) FILTER (NOT is_cancellation), 0)
               - abs(coalesce(sum(total_price) FILTER (is_cancellation), 0)) AS monetary
    FROM months JOIN clean ON invoice_date < cutoff
    WHERE customer_id IS NOT NULL GROUP BY month, cutoff, customer_id)
SELECT * REPLACE (monetary::DOUBLE AS monetary)
FROM standings WHERE recency IS NOT NULL AND monetary >= 0.01"""

RFM_SCORE_MIGRATION = f"""
WITH {RATINGS_CTES},
earlier AS (
    SELECT * FROM invoice_lines
    WHERE invoice_date < (SELECT max(invoice_date) - INTERVAL 89 DAY FROM purchases)),
{build_clean_ctes("earlier", "old_")}, {build_rfm_ctes("old_")}, {build_ratings_ctes("old_")}
SELECT coalesce(old_ratings.rfm_score, 0) AS score_before,
       coalesce(ratings.rfm_score, 0) AS score_after, count(*) AS customers,
       sum(coalesce(ratings.monetary, 0) - coalesce(old_ratings.monetary, 0))::DOUBLE
           AS monetary_change
FROM old_ratings FULL JOIN ratings USING (customer_id) GROUP BY 1, 2"""

REFUND_NETTING_IMPACT = f"""
WITH {RATINGS_CTES}, {build_clean_ctes("purchases", "gross_")}, {build_rfm_ctes("gross_")}, {build_ratings_ctes("gross_")}
SELECT customer_id, gross.monetary::DOUBLE AS gross_monetary,
       gross.monetary_rating AS gross_rating, gross.rfm_score AS gross_score,
       net.monetary::DOUBLE AS net_monetary, net.monetary_rating AS net_rating,
       net.rfm_score AS net_score, gross.rfm_score IS DISTINCT FROM net.rfm_score AS score_changed
FROM gross_ratings AS gross LEFT JOIN ratings AS net USING (customer_id)"""

RFM_SCORE_GRID = (
    f"WITH {RATINGS_CTES} {profile('ratings', 'r_score, f_score, m_score')}"
)

COUNTRY_PROFILE = f"WITH {RATINGS_CTES} {profile('ratings', 'country')}"
