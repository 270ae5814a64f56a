"""DuckDB reference SQL for the ledger queries."""

from tierwise.queries.customers_sql import EXCLUDED_CTES
from tierwise.queries.inputs_sql import (
    CLEAN_CTES,
    IS_CANCELLATION,
    IS_SERVICE,
    LINE_COLUMNS_SQL,
    LINE_TOTAL,
    RFM_CTES,
)
from tierwise.queries.profiles_sql import build_exact_summary_sql
from tierwise.schema import LINE_COLUMNS

_DROP_REASONS = f"""
fates AS (
    SELECT *, CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
                   WHEN {IS_SERVICE} THEN 'service_code'
                   WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price' END AS reason
    FROM (SELECT *, nullif(min(row_no) OVER (PARTITION BY {LINE_COLUMNS_SQL}), row_no) AS duplicate_of
          FROM invoice_lines))"""

INGEST_CSV_EXPORTS = rf"""
WITH records AS (
    SELECT line_id, CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),){{8,}}')
        THEN [nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
              FOR raw IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS f
    FROM export_lines WHERE line_no > 1),
typed AS (
    SELECT *, f[1] AS invoice_id, f[2] AS stock_code, f[3] AS description, f[8] AS country,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.0)?')
             THEN try_cast(f[4] AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND f[5] > '0001' THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_date,
        CASE WHEN regexp_full_match(f[6], '-?[0-9]{{1,9}}(\.[0-9]{{1,3}})?')
             THEN try_cast(f[6] AS DECIMAL(12, 3)) END AS unit_price,
        CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.0)?')
             THEN try_cast(f[7] AS BIGINT) END AS customer_id
    FROM records),
judged AS (
    SELECT *, CASE WHEN f IS NULL THEN 'bad_record'
                   WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
                   WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'bad_date'
                   WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_price'
                   WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer'
                   ELSE 'ok' END AS status
    FROM typed)
SELECT line_id, status, {LINE_COLUMNS_SQL} FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'"""

CLEAN_TRANSACTIONS = f"""
WITH {CLEAN_CTES} SELECT * REPLACE (total_price::DOUBLE AS total_price) FROM clean"""

EXPORT_MASTER_TABLES = f"""
WITH {RFM_CTES}
SELECT 'purchases' AS dataset, 'parquet' AS file_format, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum(total_price), 0)::DOUBLE AS amount
FROM purchases
UNION ALL
SELECT 'cancellations', 'parquet', count(*), count(DISTINCT customer_id),
       coalesce(sum(total_price), 0)
FROM cancellations
UNION ALL SELECT 'rfm', 'parquet', count(*), count(*), coalesce(sum(monetary), 0) FROM rfm
UNION ALL SELECT 'rfm', 'csv', count(*), count(*), coalesce(sum(monetary), 0) FROM rfm"""

CLEANING_REPORT = f"""
WITH {_DROP_REASONS}
SELECT count(*) AS rows_start,
       count(*) FILTER (reason = 'duplicate') AS dropped_duplicates,
       count(*) FILTER (reason = 'service_code') AS dropped_nonproduct,
       count(*) FILTER (reason = 'bad_price') AS dropped_nonpositive_price,
       count(*) FILTER (reason IS NULL AND {IS_CANCELLATION}) AS cancellations_retained,
       count(*) FILTER (reason IS NULL AND NOT {IS_CANCELLATION}) AS purchases_retained,
       purchases_retained AS rows_end
FROM fates"""

DROPPED_LINES = f"""
WITH {_DROP_REASONS} SELECT row_no, {LINE_COLUMNS_SQL}, reason, duplicate_of FROM fates WHERE reason IS NOT NULL"""

MISSING_VALUES = f"""
SELECT attribute, missing, missing > 0 AS has_missing, max(missing) OVER () > 0 AS any_missing
FROM (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in LINE_COLUMNS)}
               FROM invoice_lines) ON {LINE_COLUMNS_SQL} INTO NAME attribute VALUE missing)"""

CANCELLATION_SIGN_CHECK = f"""
SELECT *, c_prefix = (quantity_sign = 'negative') AS agrees
FROM (SELECT {IS_CANCELLATION} AS c_prefix,
             CASE sign(quantity) WHEN -1 THEN 'negative' WHEN 0 THEN 'zero' WHEN 1 THEN 'positive'
                  ELSE 'missing' END AS quantity_sign,
             count(*) AS lines, count(DISTINCT invoice_id) AS invoices, min(row_no) AS first_row_no
      FROM invoice_lines GROUP BY 1, 2)"""

RAW_PROFILE = f"""
SELECT attribute, (SELECT count(*) FROM invoice_lines) AS raw_rows,
       {list(LINE_COLUMNS)} AS raw_cols, count, mean, std, min, p25, p50, p75, max
FROM ({build_exact_summary_sql("invoice_lines", "quantity", "unit_price")})"""

REVENUE_RECONCILIATION = f"""
WITH {EXCLUDED_CTES}, {_DROP_REASONS},
placed AS (
    SELECT row_no, {LINE_TOTAL} AS amount, {IS_CANCELLATION} AS cancelled,
           coalesce(fates.reason, CASE WHEN customer_id IS NULL THEN 'no_customer' END,
                    left_out.reason, 'rated') AS bucket
    FROM fates LEFT JOIN left_out USING (customer_id))
SELECT bucket, count(row_no) AS lines,
       coalesce(sum(amount) FILTER (NOT cancelled), 0)::DOUBLE AS purchase_value,
       coalesce(sum(amount) FILTER (cancelled), 0)::DOUBLE AS cancellation_value
FROM unnest(['duplicate', 'service_code', 'bad_price', 'no_customer', 'refund_only',
             'net_nonpositive', 'undated', 'rated']) AS buckets(bucket)
LEFT JOIN placed USING (bucket) GROUP BY bucket"""
