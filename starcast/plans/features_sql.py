"""DuckDB SQL reference implementations of the feature jobs over the input tables, excluding the PCA steps."""

from starcast.functions.profiles import WEEKDAYS
from starcast.operators.features import (
    DAY_FLAGS,
    PLAIN_BUSINESS_FEATURES,
    PLAIN_USER_FEATURES,
)
from starcast.plans.estimates_sql import LEAVE_ONE_OUT_ESTIMATES
from starcast.plans.ingest_sql import CLEAN_RATINGS, REQUESTS, SIGN_UP_DATE
from starcast.plans.similarity_sql import snap_to_zero

CATEGORIES = "CASE WHEN categories <> '' THEN list_distinct(string_split(categories, ', ')) ELSE [] END"

REFERENCED_USERS = f"""
SELECT * FROM user_profiles
WHERE user_id IN (SELECT user_id FROM ({CLEAN_RATINGS}) UNION SELECT user_id FROM ({REQUESTS}))
"""

REFERENCED_BUSINESSES = f"""
SELECT * FROM business_profiles
WHERE business_id IN (SELECT business_id FROM ({CLEAN_RATINGS}) UNION SELECT business_id FROM ({REQUESTS}))
"""

CATEGORY_VOCABULARY = f"""
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx, count(*) AS n_businesses
FROM (SELECT unnest({CATEGORIES}) AS category FROM ({REFERENCED_BUSINESSES})) GROUP BY category
"""

CATEGORY_INDICATORS = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT business_id, (SELECT CAST(count(*) AS INTEGER) FROM vocabulary) AS width,
       coalesce(list(idx ORDER BY idx) FILTER (idx IS NOT NULL), []) AS indices
FROM (SELECT business_id, {CATEGORIES} AS names FROM ({REFERENCED_BUSINESSES}))
LEFT JOIN vocabulary ON list_contains(names, category) GROUP BY business_id
"""

CITY_INDICATORS = f"""
SELECT business_id, city, CAST(count(DISTINCT city) OVER () AS INTEGER) AS width,
       CASE WHEN city IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY city NULLS LAST) - 1 AS INTEGER) END
           AS idx
FROM ({REFERENCED_BUSINESSES})
"""

STATE_INDICATORS = f"""
WITH kept AS ({REFERENCED_BUSINESSES}),
states AS (SELECT coalesce(list_sort(list_distinct(list(state))), []) AS names FROM kept)
SELECT business_id, state,
       [CAST(name IS NOT DISTINCT FROM state AS INTEGER) FOR name IN array_pop_back(names)] AS state_flags
FROM kept, states
"""


def plain_user_features(profiles_sql: str) -> str:
    """Build a query for the user features that need no fitting."""
    return f"""
    SELECT user_id, average_stars, review_count AS user_review_count,
           try_cast(CAST(fans AS HUGEINT) * fans AS BIGINT) AS fans_sqr,
           CASE WHEN friends = 'None' THEN 0 ELSE CAST(len(string_split(friends, ',')) ** 2 AS BIGINT) END
               AS friends_sqr,
           CAST(DATE '2024-01-01' - {SIGN_UP_DATE} AS INTEGER) AS tenure_days, useful, funny, cool
    FROM ({profiles_sql})
    """


def plain_business_features(profiles_sql: str) -> str:
    """Build a query for the business features that need no fitting."""
    day_flags_sql = ", ".join(
        f"CAST(coalesce(map_contains(hours, '{weekday}'), false) AS INTEGER) AS {flag}"
        for weekday, flag in zip(WEEKDAYS, DAY_FLAGS)
    )
    return f"""
    SELECT business_id, stars AS business_stars, review_count AS business_review_count, latitude, longitude,
           {day_flags_sql}
    FROM ({profiles_sql})
    """


_SUMMARY_FEATURES = [
    *PLAIN_USER_FEATURES,
    *PLAIN_BUSINESS_FEATURES,
    *DAY_FLAGS,
    "cf_pred",
]

_FEATURE_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, stars,
               CASE WHEN isfinite(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) END AS value FROM matrix"""
    for name in _SUMMARY_FEATURES
)

FEATURE_SUMMARY = f"""
WITH matrix AS MATERIALIZED (
    FROM ({LEAVE_ONE_OUT_ESTIMATES})
    LEFT JOIN ({plain_user_features("FROM user_profiles")}) USING (user_id)
    LEFT JOIN ({plain_business_features("FROM business_profiles")}) USING (business_id))
SELECT feature, count(value) AS n_present, count(stars) - count(value) AS n_missing, min(value) AS min_value,
       max(value) AS max_value, {snap_to_zero("avg(value)")} AS mean_value, stddev_pop(value) AS std_value,
       {snap_to_zero("nullif(corr(value, stars), 'NaN')")} AS label_corr
FROM unnest({_SUMMARY_FEATURES}) names(feature) LEFT JOIN ({_FEATURE_VALUES}) USING (feature) GROUP BY feature
"""
