"""DuckDB SQL equivalents of the jobs that process clean ratings. Queries read views named after the input tables."""

from starcast.plans.ingest_sql import CLEAN_RATINGS, REQUESTS, VALID_EVENTS

TOTALS = "count(*) AS n, CAST(sum(stars) AS BIGINT) AS total, avg(stars) AS mean_stars"

BUSINESS_MEANS = (
    f"SELECT business_id, {TOTALS} FROM ({CLEAN_RATINGS}) GROUP BY business_id"
)

USER_MEANS = f"SELECT user_id, {TOTALS} FROM ({CLEAN_RATINGS}) GROUP BY user_id"

USER_HISTORIES = f"""
SELECT user_id, {TOTALS}, list(business_id ORDER BY business_id) AS business_ids,
       list(stars ORDER BY business_id) AS stars
FROM ({CLEAN_RATINGS}) GROUP BY user_id
"""

RATER_BLOCKS = f"""
SELECT business_id, CAST((place - 1) // 1000 AS INTEGER) AS block_no, CAST(count(*) AS INTEGER) AS n,
       list(user_id ORDER BY place) AS user_ids, list(stars ORDER BY place) AS stars
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place FROM ({CLEAN_RATINGS}))
GROUP BY ALL
"""

CENTERED_RATINGS = f"""
SELECT user_id, business_id, stars, mean_stars AS business_mean, stars - mean_stars AS centered
FROM ({CLEAN_RATINGS}) JOIN ({BUSINESS_MEANS}) USING (business_id)
"""

LEAVE_ONE_OUT_MEANS = f"""
SELECT user_id, business_id, stars,
       avg(stars) OVER (PARTITION BY business_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
           AS business_mean,
       avg(stars) OVER (PARTITION BY user_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
           AS user_mean
FROM ({CLEAN_RATINGS})
"""

COLD_START_FLAGS = f"""
WITH clean AS ({CLEAN_RATINGS})
SELECT r.line_no, user_id, business_id,
       user_id IN (SELECT user_id FROM clean) AS user_known,
       business_id IN (SELECT business_id FROM clean) AS business_known,
       clean.stars IS NOT NULL AS already_rated
FROM ({REQUESTS}) r LEFT JOIN clean USING (user_id, business_id)
"""

HOLDOUT_SPLIT = f"""
SELECT user_id, business_id, stars,
       CASE WHEN md5(concat_ws(',', '42', user_id, business_id)) < '4' THEN 'test' ELSE 'train' END AS side
FROM ({CLEAN_RATINGS})
"""

ID_DICTIONARIES = f"""
WITH pairs AS (
    SELECT user_id, business_id, true AS rated FROM ({CLEAN_RATINGS})
    UNION ALL SELECT user_id, business_id, false FROM ({REQUESTS})),
mentions AS (
    SELECT 'user' AS kind, user_id AS id, rated FROM pairs
    UNION ALL SELECT 'business', business_id, rated FROM pairs)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx,
       bool_or(rated) AS in_ratings, bool_or(NOT rated) AS in_requests
FROM mentions GROUP BY kind, id
"""

ENCODED_ROWS = f"""
WITH dictionary AS ({ID_DICTIONARIES}),
pairs AS (
    SELECT 'rating' AS source, line_no, user_id, business_id, stars FROM ({CLEAN_RATINGS})
    UNION ALL SELECT 'request', line_no, user_id, business_id, NULL FROM ({REQUESTS}))
SELECT source, line_no, u.idx AS user_idx, b.idx AS business_idx, stars
FROM pairs JOIN dictionary u ON u.kind = 'user' AND u.id = user_id
           JOIN dictionary b ON b.kind = 'business' AND b.id = business_id
"""

EXTENDED_DICTIONARIES = f"""
WITH known AS ({ID_DICTIONARIES}), arrived AS ({VALID_EVENTS}),
entries AS (
    SELECT kind, id FROM known
    UNION SELECT 'user', user_id FROM arrived
    UNION SELECT 'business', business_id FROM arrived)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY known.idx NULLS LAST, id) - 1 AS idx,
       known.idx IS NULL AS is_new
FROM entries LEFT JOIN known USING (kind, id)
"""
