"""DuckDB SQL reference implementations of the accuracy jobs, over views named after the input tables."""

from itertools import product

from starcast.plans.estimates_sql import (
    FALLBACK_MEAN,
    LEAVE_ONE_OUT_ESTIMATES,
    estimates,
)
from starcast.plans.features_sql import CATEGORIES
from starcast.plans.ingest_sql import CLEAN_RATINGS, LABELLED_REQUESTS, REQUESTS
from starcast.plans.similarity_sql import snap_to_zero

RMSE = snap_to_zero("sqrt(avg(error * error))")
MEAN_ERROR = snap_to_zero("avg(error)")

REQUEST_ERRORS = (
    f"SELECT *, cf_pred - true_stars AS error FROM ({estimates(LABELLED_REQUESTS)})"
)

ESTIMATOR_COMPARISON = f"""
WITH cautious AS ({REQUEST_ERRORS}),
errors AS (
    SELECT 'constant' AS estimator, CAST(3.75 AS DOUBLE) - true_stars AS error FROM cautious
    UNION ALL SELECT 'global_mean', (SELECT coalesce(avg(stars), 3.75) FROM ({CLEAN_RATINGS})) - true_stars
              FROM cautious
    UNION ALL SELECT 'baseline', {FALLBACK_MEAN} - true_stars FROM cautious
    UNION ALL SELECT 'cf', error FROM cautious
    UNION ALL SELECT 'cf_nearest', cf_pred - true_stars FROM ({estimates(LABELLED_REQUESTS, lowest=False)}))
SELECT estimator, count(error) AS n, {RMSE} AS rmse, avg(abs(error)) AS mae, {MEAN_ERROR} AS mean_error
FROM unnest(['constant', 'global_mean', 'baseline', 'cf', 'cf_nearest']) names(estimator)
LEFT JOIN errors USING (estimator) GROUP BY estimator
"""

ERROR_HISTOGRAM = f"""
SELECT bucket, count(error) AS n, count(error) / nullif(sum(count(error)) OVER (), 0) AS share
FROM unnest([0, 1, 2, 3, 4]) buckets(bucket)
LEFT JOIN ({REQUEST_ERRORS}) ON bucket = least(floor(round(abs(error), 9)), 4) GROUP BY bucket
"""

ERROR_BY_BRANCH = f"""
WITH errors AS (
    SELECT 'request' AS source, branch, cf_pred, cf_pred - true_stars AS error FROM ({estimates(REQUESTS)})
    UNION ALL SELECT 'rating', branch, cf_pred, cf_pred - stars FROM ({LEAVE_ONE_OUT_ESTIMATES})),
lines AS (
    FROM unnest(['request', 'rating']) s(source),
         unnest(['default', 'cold_user', 'cold_item', 'no_neighbors', 'few_neighbors', 'gated', 'weighted'])
             b(branch))
SELECT source, branch, count(cf_pred) AS n, count(error) AS n_labelled, {RMSE} AS rmse,
       {MEAN_ERROR} AS mean_error
FROM lines LEFT JOIN errors USING (source, branch) GROUP BY source, branch
"""

ERROR_BY_SEGMENT = f"""
WITH errors AS (
    SELECT error, state, city, {CATEGORIES} AS names
    FROM ({REQUEST_ERRORS}) LEFT JOIN business_profiles USING (business_id)),
segments AS (
    SELECT 'state' AS dimension, state AS segment, error FROM errors
    UNION ALL SELECT 'city', city, error FROM errors
    UNION ALL SELECT 'category', unnest(names), error FROM errors
    UNION ALL SELECT 'category', NULL, error FROM errors WHERE len(names) = 0)
SELECT dimension, segment, count(*) AS n, {RMSE} AS rmse, {MEAN_ERROR} AS mean_error
FROM segments GROUP BY dimension, segment
"""

PARAMETER_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {k} AS k, {min_common} AS min_common, '{variant}' AS variant, count(*) AS n,
           count(*) FILTER (branch = 'weighted') AS n_weighted, sqrt(avg((cf_pred - true_stars) ** 2)) AS rmse
    FROM ({estimates(LABELLED_REQUESTS, k=k, min_common=min_common, lowest=variant == "lowest")})
    """
    for k, min_common, variant in product((3, 5, 10), (2, 3, 5), ("lowest", "highest"))
)


def _fold_errors_sql(fold: int) -> str:
    holdout_sql = f"SELECT user_id, business_id, stars FROM ({CLEAN_RATINGS}) WHERE (line_no % 5 + 5) % 5 = {fold}"
    train_sql = f"SELECT * FROM ({CLEAN_RATINGS}) WHERE (line_no % 5 + 5) % 5 <> {fold}"
    return f"""
    SELECT {fold} AS fold, count(*) AS n, sqrt(avg((cf_pred - stars) ** 2)) AS rmse,
           (SELECT sqrt(avg((cf_pred - stars) ** 2)) FROM ({estimates(holdout_sql, train_sql, lowest=False)}))
               AS nearest_rmse,
           sqrt(avg(({FALLBACK_MEAN} - stars) ** 2)) AS baseline_rmse
    FROM ({estimates(holdout_sql, train_sql)})
    """


CROSS_VALIDATION = " UNION ALL ".join(_fold_errors_sql(fold) for fold in range(5))
