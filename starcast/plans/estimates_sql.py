"""DuckDB SQL reference implementations of the prediction jobs, over views named after the input tables."""

from starcast.plans.ingest_sql import CLEAN_RATINGS, REQUESTS
from starcast.plans.ratings_sql import LEAVE_ONE_OUT_MEANS
from starcast.plans.similarity_sql import SIM, WEIGHT, snap_to_zero, scaled_deviations

FALLBACK_MEAN = "coalesce(business_mean, user_mean, 3.75)"


def ranked_neighbors(
    pairs_sql: str,
    ratings_sql: str = CLEAN_RATINGS,
    min_common: int = 3,
    sort_order: str = "ASC",
    hide_own: bool = False,
) -> str:
    """Build a query that ranks all neighbours of each distinct pair; ``hide_own`` excludes the pair's own rating."""
    return f"""
    WITH scaled AS ({scaled_deviations(ratings_sql)}),
    shared AS MATERIALIZED (
        SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n,
               sum(a.deviation * b.deviation) AS xy, sum(a.deviation * a.deviation) AS xx,
               sum(b.deviation * b.deviation) AS yy
        FROM scaled a JOIN scaled b USING (user_id) GROUP BY ALL),
    candidates AS MATERIALIZED (
        SELECT p.user_id, p.business_id, rated.business_id AS neighbor_id, rated.stars AS neighbor_stars,
               CAST(own.stars IS NOT NULL AS INTEGER) AS hidden, coalesce(own.deviation, 0) AS x,
               hidden * rated.deviation AS y
        FROM (SELECT DISTINCT user_id, business_id FROM ({pairs_sql})) p
        LEFT JOIN (FROM scaled WHERE {hide_own}) own USING (user_id, business_id)
        JOIN scaled rated ON rated.user_id = p.user_id
        WHERE NOT ({hide_own} AND rated.business_id = p.business_id)),
    sums AS (
        SELECT user_id, business_id, neighbor_id, neighbor_stars, n - hidden AS n_shared,
               xy - x * y AS xy, xx - x * x AS xx, yy - y * y AS yy
        FROM candidates JOIN shared USING (business_id, neighbor_id) WHERE n_shared >= {min_common})
    SELECT *, CAST(row_number() OVER ranking AS INTEGER) AS neighbor_rank
    FROM (SELECT *, {SIM} AS sim, {WEIGHT} AS weight FROM sums)
    WINDOW ranking AS (PARTITION BY user_id, business_id ORDER BY round(weight, 9) {sort_order}, neighbor_id)
    """


def with_means(pairs_sql: str, ratings_sql: str = CLEAN_RATINGS) -> str:
    """Build a query that joins the user and business mean ratings to each pair."""
    return f"""
    WITH known AS ({ratings_sql})
    SELECT * FROM ({pairs_sql})
    LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM known GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM known GROUP BY ALL) USING (business_id)
    """


def _vote_estimates_sql(
    pairs_with_means_sql: str, neighbors_sql: str, k: int, gate: float
) -> str:
    return f"""
    WITH votes AS (
        SELECT user_id, business_id, count(*) AS voters, sum(weight * neighbor_stars) AS num,
               sum(abs(weight)) AS den
        FROM ({neighbors_sql}) WHERE neighbor_rank <= {k} GROUP BY ALL)
    SELECT *, CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'default'
                   WHEN user_mean IS NULL THEN 'cold_user'
                   WHEN business_mean IS NULL THEN 'cold_item'
                   WHEN voters IS NULL THEN 'no_neighbors'
                   WHEN voters < {k} THEN 'few_neighbors'
                   WHEN round(num, 9) <= {gate} THEN 'gated'
                   ELSE 'weighted' END AS branch,
           CASE WHEN branch = 'weighted' THEN num / den ELSE {FALLBACK_MEAN} END AS cf_pred
    FROM ({pairs_with_means_sql}) LEFT JOIN votes USING (user_id, business_id)
    """


def estimates(
    pairs_sql: str,
    ratings_sql: str = CLEAN_RATINGS,
    k: int = 5,
    min_common: int = 3,
    lowest: bool = True,
) -> str:
    """Build a query that returns each pair with its user and business means, ``branch`` and ``cf_pred``."""
    neighbors_sql = ranked_neighbors(
        pairs_sql, ratings_sql, min_common, "ASC" if lowest else "DESC"
    )
    return _vote_estimates_sql(
        with_means(pairs_sql, ratings_sql),
        neighbors_sql,
        k,
        gate=5 * k if lowest else 0,
    )


MEAN_ESTIMATES = f"""
SELECT line_no, user_id, business_id,
       CASE WHEN business_mean IS NOT NULL THEN 'business' WHEN user_mean IS NOT NULL THEN 'user'
            ELSE 'default' END AS basis,
       {FALLBACK_MEAN} AS estimate
FROM ({with_means(REQUESTS)})
"""

REQUEST_ESTIMATES = f"SELECT line_no, user_id, business_id, branch, cf_pred FROM ({estimates(REQUESTS)})"

NEAREST_ESTIMATES = f"""
SELECT line_no, user_id, business_id, branch, cf_pred FROM ({estimates(REQUESTS, lowest=False)})
"""

LEAVE_ONE_OUT_ESTIMATES = f"""
SELECT user_id, business_id, stars, branch, cf_pred
FROM ({_vote_estimates_sql(LEAVE_ONE_OUT_MEANS, ranked_neighbors(CLEAN_RATINGS, hide_own=True), k=5, gate=25)})
"""

REQUEST_NEIGHBORS = f"""
SELECT user_id, business_id, neighbor_rank, neighbor_id, neighbor_stars, n_shared, {snap_to_zero("weight")} AS weight
FROM ({ranked_neighbors(REQUESTS)}) WHERE neighbor_rank <= 5
"""

NEIGHBOR_VOTES = f"""
WITH votes AS (
    SELECT user_id, business_id, count(neighbor_id) AS n_neighbors,
           coalesce(sum(weight * neighbor_stars) FILTER (neighbor_rank <= 5), 0) AS num,
           coalesce(sum(abs(weight)) FILTER (neighbor_rank <= 5), 0) AS den
    FROM (SELECT DISTINCT user_id, business_id FROM ({REQUESTS}))
    LEFT JOIN ({ranked_neighbors(REQUESTS)}) USING (user_id, business_id) GROUP BY ALL)
SELECT user_id, business_id, coalesce(rated, 0) AS n_candidates, n_neighbors, {snap_to_zero("num")} AS num,
       {snap_to_zero("den")} AS den, CASE WHEN den >= 1e-9 THEN {snap_to_zero("num / den")} END AS vote
FROM votes LEFT JOIN (SELECT user_id, count(*) AS rated FROM ({CLEAN_RATINGS}) GROUP BY ALL) USING (user_id)
"""

EXPORTED_ESTIMATES = f"""
SELECT row_number() OVER (ORDER BY line_no) AS row_no, user_id, business_id,
       least(5, greatest(1, cf_pred)) AS stars
FROM ({NEAREST_ESTIMATES})
"""

_BIAS_ITERATION_CTES = ", ".join(f"""
    businesses_{iteration} AS MATERIALIZED (
        SELECT business_id, sum(stars - m - user_offset) / (count(*) + 5) AS business_offset
        FROM overall, clean JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, sum(stars - m - business_offset) / (count(*) + 5) AS user_offset
        FROM overall, clean JOIN businesses_{iteration} USING (business_id) GROUP BY user_id)
    """ for iteration in range(1, 11))

BIAS_BASELINE_ESTIMATES = f"""
WITH clean AS ({CLEAN_RATINGS}),
overall AS (SELECT coalesce(avg(stars), 3.75) AS m FROM clean),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_offset FROM clean),
{_BIAS_ITERATION_CTES}
SELECT line_no, user_id, business_id, {snap_to_zero("coalesce(user_offset, 0)")} AS user_offset,
       {snap_to_zero("coalesce(business_offset, 0)")} AS business_offset,
       least(5, greatest(1, m + coalesce(user_offset, 0) + coalesce(business_offset, 0))) AS stars
FROM overall, ({REQUESTS}) LEFT JOIN users_10 USING (user_id) LEFT JOIN businesses_10 USING (business_id)
"""
