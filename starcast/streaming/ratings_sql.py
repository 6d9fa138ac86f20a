"""DuckDB reference queries for the rating streams' results after all input has been processed."""

from starcast.plans.ingest_sql import CLEAN_RATINGS, PARSED_RATING_LINES, VALID_EVENTS
from starcast.plans.maintenance_sql import MERGED_RATINGS
from starcast.plans.ratings_sql import TOTALS
from starcast.plans.similarity_sql import LATEST_EVENTS

UPLOAD_SUMMARY = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS n_accepted, count(*) FILTER (status <> 'ok') AS n_rejected,
       count(DISTINCT (user_id, business_id)) FILTER (status = 'ok') AS n_pairs,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars_total
FROM ({PARSED_RATING_LINES}) WHERE status <> 'header' GROUP BY file_name
"""

CURRENT_RATINGS = f"""
SELECT user_id, business_id, coalesce(arrived.stars, kept.stars) AS stars, event_id,
       coalesce(n_events, 0) AS n_events
FROM ({CLEAN_RATINGS}) kept FULL JOIN ({LATEST_EVENTS}) arrived USING (user_id, business_id)
"""

CURRENT_MEANS = f"""
WITH merged AS ({MERGED_RATINGS})
SELECT 'business' AS kind, business_id AS id, {TOTALS} FROM merged GROUP BY business_id
UNION ALL SELECT 'user', user_id, {TOTALS} FROM merged GROUP BY user_id
"""

CURRENT_SUPPORT = f"""
WITH merged AS ({MERGED_RATINGS})
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n,
       count(*) FILTER (a.old_stars IS NOT NULL AND b.old_stars IS NOT NULL) AS old_n
FROM merged a JOIN merged b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY ALL HAVING n >= 3
"""

DAILY_BUSINESS_RATINGS = f"""
SELECT business_id, CAST(rated_at AS DATE) AS rated_on, count(*) FILTER (NOT late) AS n_on_time,
       count(*) FILTER (late) AS n_late, avg(stars) FILTER (NOT late) AS mean_stars
FROM (SELECT *, received_at > rated_at + INTERVAL 24 HOURS AS late FROM ({VALID_EVENTS})) GROUP BY ALL
"""
