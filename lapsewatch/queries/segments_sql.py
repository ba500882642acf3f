"""DuckDB SQL equivalents of the segmentation queries that need no iterative model fitting."""

from lapsewatch.queries.shared_sql import (
    ENGAGEMENT_TIER,
    BASELINE_DISTANCES,
    BASELINE_SEGMENT,
    MEASURES,
    z_score,
)

CLUSTERING_INPUT = f"""
SELECT {MEASURES} FROM customer_base
WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND isfinite(monetary) AND monetary < 10000"""

TRAIN_TEST_SPLIT = f"""
SELECT *, if(('0x' || md5(concat_ws('|', 42, customer_id, country))[:8])::BIGINT % 100 < 70, 'train', 'test')
          AS split
FROM ({CLUSTERING_INPUT})"""

_IS_TRAINING = "split = 'train'"

SCALE_TRAIN_TEST = f"""
SELECT *, {z_score("recency_days", _IS_TRAINING)} AS z_recency, {z_score("frequency", _IS_TRAINING)} AS z_frequency,
       {z_score("monetary", _IS_TRAINING)} AS z_monetary
FROM ({TRAIN_TEST_SPLIT})"""

_NEAREST_CENTRE_QUERY = f"""
SELECT *, {BASELINE_SEGMENT} AS cluster_id, list_min({BASELINE_DISTANCES}) AS squared_distance FROM ({CLUSTERING_INPUT})"""

ASSIGN_NEAREST_CENTRE = f"SELECT customer_id, country, cluster_id, squared_distance FROM ({_NEAREST_CENTRE_QUERY})"

CLUSTER_PROFILES = f"""
SELECT cluster_id, count(*) AS customers, avg(recency_days) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary
FROM ({_NEAREST_CENTRE_QUERY}) GROUP BY cluster_id"""

TIER_SILHOUETTE = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, {ENGAGEMENT_TIER} AS tier,
           {z_score("recency_days")} AS r, {z_score("frequency")} AS f, {z_score("monetary")} AS m
    FROM ({CLUSTERING_INPUT})
),
tiers AS (
    SELECT tier, count(*) AS n, sum(r) AS r, sum(f) AS f, sum(m) AS m, sum(r * r + f * f + m * m) AS squares
    FROM points GROUP BY tier
),
summed_distances AS (
    SELECT id, p.tier, p.tier = t.tier AS own, n,
           n * (p.r * p.r + p.f * p.f + p.m * p.m) + squares - 2 * (p.r * t.r + p.f * t.f + p.m * t.m) AS total
    FROM points p, tiers t
),
nearness AS (
    SELECT tier, min(total / nullif(n - 1, 0)) FILTER (own) AS a, min(total / n) FILTER (NOT own) AS b
    FROM summed_distances GROUP BY id, tier
)
SELECT coalesce(tier, 'All') AS risk_tier, count(*) AS customers,
       avg(CASE WHEN b IS NULL THEN NULL WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END) AS silhouette
FROM nearness GROUP BY ROLLUP (tier)"""
