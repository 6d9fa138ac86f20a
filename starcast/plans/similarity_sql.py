"""DuckDB SQL equivalents of the similarity and recommendation jobs. Queries read views named after the input tables."""

from starcast.plans.ingest_sql import CLEAN_RATINGS, VALID_EVENTS

SIM = "CASE WHEN xx = 0 OR yy = 0 THEN 0 ELSE xy / sqrt(CAST(xx AS DOUBLE) * yy) END"
WEIGHT = "sim * CASE WHEN sim < 0 THEN 0.1 ELSE 1.1 END"


def snap_to_zero(expression: str) -> str:
    """Wrap a SQL expression so that it evaluates to 0 when its absolute value is below 1e-9."""
    return f"CASE WHEN abs({expression}) < 1e-9 THEN 0 ELSE {expression} END"


def scaled_deviations(ratings_sql: str) -> str:
    """Build a query for each rating's deviation from its business mean.

    Deviations are multiplied by the business's rating count (``size``) so that they remain integers.
    """
    return f"""
    SELECT user_id, business_id, stars, count(*) OVER business AS size,
           CAST(size * stars - sum(stars) OVER business AS HUGEINT) AS deviation
    FROM ({ratings_sql}) WINDOW business AS (PARTITION BY business_id)
    """


def similarities(ratings_sql: str) -> str:
    """Build the business similarity query from any query that returns clean ratings."""
    return f"""
    WITH scaled AS ({scaled_deviations(ratings_sql)}),
    sums AS (
        SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n,
               sum(a.deviation * b.deviation) / any_value(a.size * b.size) AS xy,
               sum(a.deviation * a.deviation) / any_value(a.size * a.size) AS xx,
               sum(b.deviation * b.deviation) / any_value(b.size * b.size) AS yy
        FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.business_id < b.business_id
        GROUP BY ALL HAVING n >= 3)
    SELECT business_a, business_b, n,
           {", ".join(f"{snap_to_zero(name)} AS {name}" for name in ("xy", "xx", "yy", "sim", "weight"))}
    FROM (SELECT *, {SIM} AS sim, {WEIGHT} AS weight FROM sums)
    """


SIMILARITIES = similarities(CLEAN_RATINGS)

SHARED_RATERS = f"SELECT business_a, business_b, n FROM ({SIMILARITIES})"

STRONG_PAIRS = f"""
SELECT business_a, business_b, sim AS sim_estimate FROM ({SIMILARITIES}) WHERE n >= 10 AND round(sim, 9) >= 0.7
"""

MOST_SIMILAR = f"""
WITH positive AS (SELECT * FROM ({SIMILARITIES}) WHERE sim > 1e-9),
partners AS (
    SELECT business_a AS business_id, business_b AS similar_id, n AS n_shared, sim FROM positive
    UNION ALL SELECT business_b, business_a, n, sim FROM positive)
SELECT business_id, CAST(row_number() OVER ranking AS INTEGER) AS similar_rank, similar_id, n_shared, sim
FROM partners
WINDOW ranking AS (PARTITION BY business_id ORDER BY round(sim, 9) DESC, n_shared DESC, similar_id)
QUALIFY similar_rank <= 10
"""

CLUSTERS = f"""
WITH RECURSIVE strong AS (SELECT * FROM ({SIMILARITIES}) WHERE round(sim, 9) >= 0.9),
links AS (
    SELECT business_a AS business_id, business_b AS partner FROM strong
    UNION ALL SELECT business_b, business_a FROM strong),
reached(business_id, origin) AS (
    SELECT DISTINCT business_id, business_id FROM ({CLEAN_RATINGS})
    WHERE business_id NOT IN (SELECT business_b FROM strong)
    UNION SELECT partner, origin FROM reached JOIN links USING (business_id))
SELECT business_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY business_id
"""

RECOMMENDATIONS = f"""
WITH clean AS ({CLEAN_RATINGS}),
candidates AS (
    SELECT user_id, similar_id AS business_id, count(*) AS n_links, sum(sim * stars) / sum(sim) AS score
    FROM clean JOIN ({MOST_SIMILAR}) USING (business_id) GROUP BY user_id, similar_id)
SELECT user_id, CAST(row_number() OVER ranking AS INTEGER) AS list_rank, business_id, n_links, score
FROM candidates ANTI JOIN clean USING (user_id, business_id)
WINDOW ranking AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, n_links DESC, business_id)
QUALIFY list_rank <= 10
"""

LATEST_EVENTS = f"""
SELECT *, count(*) OVER (PARTITION BY user_id, business_id) AS n_events FROM ({VALID_EVENTS})
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
"""

HIT_RATES = f"""
WITH liked AS (
    SELECT user_id, business_id FROM ({LATEST_EVENTS}) ANTI JOIN ({CLEAN_RATINGS}) USING (user_id, business_id)
    WHERE stars >= 4),
placed AS (SELECT user_id, list_rank FROM liked LEFT JOIN ({RECOMMENDATIONS}) USING (user_id, business_id))
SELECT k, count(DISTINCT user_id) AS n_users, count(user_id) AS n_liked,
       count(*) FILTER (list_rank <= k) AS n_hits,
       count(DISTINCT user_id) FILTER (list_rank <= k) / nullif(n_users, 0) AS hit_rate,
       n_hits / nullif(n_liked, 0) AS recall
FROM unnest([1, 5, 10]) cutoffs(k) LEFT JOIN placed ON true GROUP BY k
"""
