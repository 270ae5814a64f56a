"""DuckDB reference SQL for the final results of the merge and streaming jobs."""

from tierwise.queries.groupings_sql import AMOUNT_AGGREGATES, lines_with_segment_sql
from tierwise.queries.inputs_sql import (
    TIER_CTES,
    LINE_COLUMNS_SQL,
    RFM_CTES,
    RFM_AS_DOUBLES,
    build_clean_ctes,
    build_rfm_ctes,
)
from tierwise.queries.trading_sql import PRODUCTS

_FEED_SUBQUERY = f"(SELECT received_at AS row_no, {LINE_COLUMNS_SQL} FROM line_feed)"
_LEDGER_AND_FEED_SUBQUERY = f"""(
    SELECT {{source: 0, received: TIMESTAMP '2000-01-01', number: row_no}} AS row_no, {LINE_COLUMNS_SQL}
    FROM invoice_lines
    UNION ALL
    SELECT {{source: 1, received: received_at, number: feed_no}}, {LINE_COLUMNS_SQL} FROM line_feed)"""
_BEFORE_AND_AFTER_CTES = f"{RFM_CTES}, {build_clean_ctes(_LEDGER_AND_FEED_SUBQUERY, 'new_')}, {build_rfm_ctes('new_')}"

MERGE_FEED_LINES = f"""
WITH {build_clean_ctes(_LEDGER_AND_FEED_SUBQUERY)}
SELECT if(row_no.source = 0, 'ledger', 'feed') AS source, row_no.number AS source_no, {LINE_COLUMNS_SQL},
       total_price::DOUBLE AS total_price, is_cancellation
FROM clean"""

UPSERT_CUSTOMER_RFM = f"""
WITH {_BEFORE_AND_AFTER_CTES}
SELECT {RFM_AS_DOUBLES}
FROM (SELECT new_rfm.*, CASE
          WHEN rfm.customer_id IS NULL THEN 'inserted'
          WHEN (rfm.frequency, rfm.gross_monetary, rfm.refunds)
              <> (new_rfm.frequency, new_rfm.gross_monetary, new_rfm.refunds) THEN 'updated'
          ELSE 'kept' END AS change
      FROM new_rfm LEFT JOIN rfm ON rfm.customer_id = new_rfm.customer_id)"""

STREAM_CLEAN_TRANSACTIONS = f"""
WITH {build_clean_ctes(_FEED_SUBQUERY)}
SELECT {LINE_COLUMNS_SQL}, total_price::DOUBLE AS total_price, is_cancellation FROM clean"""

STREAM_CUSTOMER_RFM = f"WITH {build_clean_ctes(_FEED_SUBQUERY)}, {build_rfm_ctes()} SELECT {RFM_AS_DOUBLES} FROM rfm"

STREAM_HOURLY_TRADE = f"""
WITH {build_clean_ctes(_FEED_SUBQUERY)}
SELECT date_trunc('hour', invoice_date) AS hour_start,
       count(DISTINCT invoice_id) FILTER (NOT is_cancellation) AS transactions, {AMOUNT_AGGREGATES},
       count(*) AS lines, count(*) FILTER (row_no > invoice_date + INTERVAL 24 HOUR) AS late_lines
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1"""

STREAM_TOP_PRODUCTS = (
    f"WITH {build_clean_ctes(_FEED_SUBQUERY)}, {PRODUCTS} SELECT * FROM bestsellers"
)

STREAM_REFUND_WATCHLIST = f"""
WITH {_BEFORE_AND_AFTER_CTES}
SELECT customer_id, gross_monetary::DOUBLE AS gross, refunds::DOUBLE AS refunds,
       refunds::DOUBLE / gross_monetary::DOUBLE AS refund_ratio,
       customer_id NOT IN (SELECT customer_id FROM buyers
                           WHERE gross_monetary > 0 AND 2 * refunds > gross_monetary) AS is_new
FROM new_buyers WHERE gross_monetary > 0 AND 2 * refunds > gross_monetary"""

STREAM_TIER_REVENUE = f"""
WITH {TIER_CTES}, {build_clean_ctes(_FEED_SUBQUERY, "feed_")}
SELECT scheme, segment, invoice_date::DATE AS day, count(*) AS lines, {AMOUNT_AGGREGATES}
FROM {lines_with_segment_sql("feed_clean")} GROUP BY 1, 2, 3"""
