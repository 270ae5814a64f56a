"""DuckDB reference SQL for the queries on manually maintained customer groupings."""

from tierwise.queries.inputs_sql import TIER_CTES, box_stats_sql, profile, unpivot_sql

AMOUNT_AGGREGATES = """coalesce(sum(total_price) FILTER (NOT is_cancellation), 0)::DOUBLE AS revenue,
    abs(coalesce(sum(total_price) FILTER (is_cancellation), 0))::DOUBLE AS refunds"""

_SHAPE_CTES = f"""{TIER_CTES},
points AS (
    SELECT scheme, group_no, customer_id,
           [recency_rating, frequency_rating, monetary_rating] AS place
    FROM members),
centres AS (
    SELECT scheme, group_no, count(*) AS n, [avg(place[1]), avg(place[2]), avg(place[3])] AS centre
    FROM points GROUP BY 1, 2),
shapes AS (
    SELECT scheme, group_no, n, centre, sum(pow(list_distance(place, centre), 2)) AS sse,
           avg(list_distance(place, centre)) AS spread
    FROM points JOIN centres USING (scheme, group_no) GROUP BY 1, 2, 3, 4),
rivals AS (
    SELECT scheme, own.group_no, other.group_no AS rival_group,
           if(list_distance(own.centre, other.centre) < 1e-12, 0,
              (own.spread + other.spread) / list_distance(own.centre, other.centre)) AS worst_ratio
    FROM shapes AS own JOIN shapes AS other USING (scheme) WHERE own.group_no <> other.group_no
    QUALIFY row_number() OVER (
        PARTITION BY scheme, own.group_no ORDER BY round(worst_ratio, 10) DESC, rival_group) = 1)"""

EVALUATE_GROUPINGS = f"""
WITH {_SHAPE_CTES},
distances AS (
    SELECT scheme, own.customer_id, own.group_no = other.group_no AS is_own,
           avg(list_distance(own.place, other.place)) AS distance
    FROM points AS own JOIN points AS other USING (scheme)
    WHERE own.customer_id <> other.customer_id
    GROUP BY scheme, own.customer_id, own.group_no, other.group_no),
silhouettes AS (
    SELECT scheme, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM (SELECT scheme, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
          FROM distances GROUP BY scheme, customer_id)
    GROUP BY scheme),
schemes AS (
    SELECT scheme, sum(n)::BIGINT AS members, count(*) AS g, sum(sse) AS within,
           coalesce(sum(n) FILTER (group_no = -1), 0)::BIGINT AS noise_points,
           count(*) FILTER (group_no <> -1) AS n_clusters, avg(worst_ratio) AS blur
    FROM shapes LEFT JOIN rivals USING (scheme, group_no) GROUP BY scheme),
scatter AS (
    SELECT scheme, count(*) * (var_pop(place[1]) + var_pop(place[2]) + var_pop(place[3])) AS squares
    FROM points GROUP BY scheme)
SELECT scheme, members, noise_points, n_clusters,
       CASE WHEN n_clusters > 1 THEN round(score, 4) END AS silhouette,
       CASE WHEN n_clusters > 1 THEN if(within < 1e-20, 1,
            round((squares - within) / (g - 1) / (within / (members - g)), 1)) END
           AS calinski_harabasz,
       CASE WHEN n_clusters > 1 THEN round(blur, 4) END AS davies_bouldin
FROM schemes JOIN scatter USING (scheme) LEFT JOIN silhouettes USING (scheme)"""

GROUP_SEPARATION = f"""
WITH {_SHAPE_CTES}
SELECT scheme, group_no, n AS members, centre[1] AS centroid_recency,
       centre[2] AS centroid_frequency, centre[3] AS centroid_monetary, sse, spread,
       rival_group, worst_ratio
FROM shapes LEFT JOIN rivals USING (scheme, group_no)"""

BAND_SEGMENTS = f"""
WITH {TIER_CTES}
SELECT scheme, customer_id, group_no, rfm_score, group_mean_score, segment FROM banded"""

SEGMENT_PROFILE = f"""
WITH {TIER_CTES}
SELECT * FROM (SELECT scheme, unnest(['Gold', 'Silver', 'Bronze']) AS segment
               FROM banded GROUP BY scheme)
LEFT JOIN ({profile("banded", "scheme, segment", "PARTITION BY scheme")}) USING (scheme, segment)"""

CLUSTER_PROFILE = f"""
WITH {TIER_CTES} {profile("banded", "scheme, group_no, segment", "PARTITION BY scheme")}"""

_TIER_VALUES = unpivot_sql(
    "banded", "recency", "frequency", "monetary", keys="scheme, segment,"
)
SEGMENT_BOX_STATS = (
    f"WITH {TIER_CTES} {box_stats_sql(_TIER_VALUES, 'scheme, segment, attribute')}"
)


def lines_with_segment_sql(source: str) -> str:
    """Build a subquery with one row per dated line and scheme, joined to the customer's segment."""
    return f"""(
    SELECT * REPLACE (coalesce(segment, 'Unassigned') AS segment)
    FROM (SELECT *, unnest((SELECT list(DISTINCT scheme) FROM banded)) AS scheme
          FROM {source} WHERE invoice_date IS NOT NULL)
    LEFT JOIN (SELECT scheme, customer_id, segment FROM banded) USING (scheme, customer_id))"""


TIER_MONTHLY_REVENUE = f"""
WITH {TIER_CTES}
SELECT scheme, segment, strftime(invoice_date, '%Y-%m') AS month,
       count(DISTINCT customer_id) FILTER (NOT is_cancellation) AS buyers,
       count(DISTINCT invoice_id) FILTER (NOT is_cancellation) AS invoices, {AMOUNT_AGGREGATES}
FROM {lines_with_segment_sql("clean")} GROUP BY 1, 2, 3"""

TIER_TOP_PRODUCTS = f"""
WITH {TIER_CTES}
SELECT scheme, segment,
       row_number() OVER (PARTITION BY scheme, segment
                          ORDER BY coalesce(sum(total_price), 0) DESC, stock_code)::INTEGER
           AS position,
       stock_code, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT customer_id) AS customers
FROM purchases JOIN banded USING (customer_id)
WHERE stock_code IS NOT NULL GROUP BY scheme, segment, stock_code QUALIFY position <= 10"""
