"""DuckDB SQL equivalents of each maintenance job's first run. Queries read views named after the input tables."""

from starcast.plans.estimates_sql import estimates
from starcast.plans.ingest_sql import (
    CLEAN_RATINGS,
    PARSED_BUSINESS_LINES,
    PARSED_USER_LINES,
    REQUESTS,
)
from starcast.plans.similarity_sql import LATEST_EVENTS, SIMILARITIES, similarities

MERGED_RATINGS = f"""
SELECT user_id, business_id, coalesce(arrived.stars, kept.stars) AS stars, kept.stars AS old_stars, event_id,
       CASE WHEN kept.stars IS NULL THEN 'inserted' WHEN arrived.stars <> kept.stars THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({CLEAN_RATINGS}) kept FULL JOIN ({LATEST_EVENTS}) arrived USING (user_id, business_id)
"""

REFRESHED_SIMILARITIES = f"""
SELECT business_a, business_b, fresh.n, fresh.sim, fresh.weight, stale.weight AS old_weight
FROM ({similarities(MERGED_RATINGS)}) fresh LEFT JOIN ({SIMILARITIES}) stale USING (business_a, business_b)
"""

CHANGED_ESTIMATES = f"""
SELECT line_no, user_id, business_id, stale.branch AS old_branch, stale.cf_pred AS old_pred,
       fresh.branch, fresh.cf_pred
FROM ({estimates(REQUESTS)}) stale
JOIN ({estimates(REQUESTS, MERGED_RATINGS)}) fresh USING (line_no, user_id, business_id)
WHERE stale.branch <> fresh.branch OR abs(stale.cf_pred - fresh.cf_pred) > 1e-9
"""


def _latest_profiles_sql(parsed_sql: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (status) FROM ({parsed_sql}) WHERE status = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {key})
    """


def _upsert_sql(target_sql: str, source_sql: str, key: str) -> str:
    return f"""
    WITH kept AS ({target_sql}), delivered AS ({source_sql})
    SELECT *, CAST(NULL AS BIGINT) AS line_no, 'kept' AS outcome FROM kept ANTI JOIN delivered USING ({key})
    UNION ALL BY NAME
    SELECT *, CASE WHEN {key} IN (SELECT {key} FROM kept) THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM delivered
    """


EXPORTED_USERS = _latest_profiles_sql(PARSED_USER_LINES, "user_id")

EXPORTED_BUSINESSES = _latest_profiles_sql(PARSED_BUSINESS_LINES, "business_id")

UPSERTED_USERS = _upsert_sql("FROM user_profiles", EXPORTED_USERS, "user_id")

UPSERTED_BUSINESSES = _upsert_sql(
    "SELECT * REPLACE (list_sort(map_entries(hours)) AS hours) FROM business_profiles",
    EXPORTED_BUSINESSES,
    "business_id",
)
