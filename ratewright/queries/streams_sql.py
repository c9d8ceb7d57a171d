"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.streams`, run over the full input."""

from ratewright.queries.evaluation_sql import ALIGN_PREDICTIONS
from ratewright.queries.features_sql import (
    BUILD_FEATURES,
    INDICATOR_LIST,
    with_indicators,
)
from ratewright.queries.feed_sql import CLOSES
from ratewright.queries.panel_sql import INITIAL_PANEL_LOAD, MEASURE_LIST
from ratewright.queries.serving_sql import EXCHANGE_ADVICE, NEWEST_RUNS

STREAM_PANEL_REFRESH = INITIAL_PANEL_LOAD
STREAM_FEATURE_REFRESH = BUILD_FEATURES
STREAM_EXCHANGE_ADVICE = EXCHANGE_ADVICE

STREAM_PANEL_UPSERT = f"""
SELECT series_id, obs_date, {MEASURE_LIST}, batch_id AS last_batch_id
FROM (FROM macro_panel UNION ALL BY NAME FROM panel_batches WHERE usd_krw IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY staged_at DESC NULLS LAST, batch_id DESC) = 1
"""

STREAM_DAILY_CLOSES = f"""
SELECT series_id, instrument, obs_date, value AS close_price, id AS quote_id, fetched_at FROM ({CLOSES})
"""

STREAM_LIVE_INDICATORS = f"""
SELECT series_id, instrument, count(*) OVER history AS trading_days, obs_date, close_price, {INDICATOR_LIST}
FROM ({with_indicators(STREAM_DAILY_CLOSES, "close_price", "PARTITION BY series_id, instrument ORDER BY obs_date")})
WINDOW history AS (PARTITION BY series_id, instrument) QUALIFY obs_date = max(obs_date) OVER history
"""

STREAM_LATEST_RUN = (
    f"SELECT series_id, run_id, trained_date, horizon_rates FROM ({NEWEST_RUNS})"
)

STREAM_FORECAST_METRICS = f"""
SELECT series_id, run_id, count(*) AS pairs, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
    avg(residual) AS mean_error
FROM ({ALIGN_PREDICTIONS}) GROUP BY ALL
"""

# Exact values of the counts that the coverage stream approximates.
EXACT_FEED_COVERAGE = f"""
SELECT instrument, year(obs_date)::INT AS obs_year, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(DISTINCT series_id) AS series_count, count(*) AS series_days
FROM ({CLOSES}) GROUP BY ALL
"""
