"""DuckDB reference query for the accuracy monitor's results after all input has been processed."""

from starcast.plans.accuracy_sql import MEAN_ERROR, RMSE
from starcast.plans.estimates_sql import estimates
from starcast.plans.ingest_sql import VALID_EVENTS

DAILY_ERROR = f"""
SELECT CAST(rated_at AS DATE) AS rated_on, count(*) AS n,
       count(*) FILTER (user_mean IS NULL OR business_mean IS NULL) AS n_cold,
       {RMSE} AS rmse, {MEAN_ERROR} AS mean_error
FROM (SELECT *, cf_pred - stars AS error FROM ({estimates(VALID_EVENTS)})) GROUP BY rated_on
"""
