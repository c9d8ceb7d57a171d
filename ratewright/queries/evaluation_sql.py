"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.evaluation`."""

from ratewright.queries.features_sql import BUILD_FEATURES
from ratewright.queries.panel_sql import DAY_ORDER

_MATCHED_PREDICTIONS = f"""
SELECT * FROM (SELECT DISTINCT * FROM return_predictions WHERE isfinite(predicted_return)) JOIN (
    SELECT series_id, obs_date AS base_date, usd_krw AS base_price,
        lead(obs_date, 7) OVER w AS target_date, lead(usd_krw, 7) OVER w AS actual
    FROM macro_panel WINDOW w AS ({DAY_ORDER})
) USING (series_id, base_date)
"""

ALIGN_PREDICTIONS = f"""
SELECT series_id, run_id, base_date, target_date, base_price, base_price * exp(predicted_return) AS predicted,
    actual, actual - predicted AS residual
FROM ({_MATCHED_PREDICTIONS}) WHERE isfinite(residual)
"""

RESTORE_SCALED_PREDICTIONS = f"""
WITH labelled AS (
    SELECT series_id, obs_date AS base_date, usd_krw AS base_price, lead(target_return) OVER ({DAY_ORDER}) AS y,
        min(target_return) OVER (PARTITION BY series_id) AS low,
        max(target_return) OVER (PARTITION BY series_id) AS high
    FROM ({BUILD_FEATURES})
)
SELECT series_id, run_id, base_date, scaled_output * if(high = low, 1, high - low) + low AS predicted_return,
    base_price, base_price * exp(predicted_return) AS predicted, base_price * exp(y) AS actual
FROM (SELECT DISTINCT * FROM scaled_predictions) JOIN labelled USING (series_id, base_date)
WHERE isfinite(scaled_output) AND y IS NOT NULL
"""

FORECAST_METRICS = f"""
SELECT series_id, run_id, count(*) AS pairs, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(actual) = max(actual) THEN bool_and(residual = 0)::DOUBLE
        ELSE 1 - sum(residual ** 2) / sum((actual - mean_actual) ** 2) END AS r2_score
FROM (SELECT *, avg(actual) OVER (PARTITION BY series_id, run_id) AS mean_actual FROM ({ALIGN_PREDICTIONS}))
GROUP BY ALL
"""

HUBER_LOSS = f"""
SELECT series_id, run_id, count(*) AS pairs, avg(if(abs(e) <= 1, e * e / 2, abs(e) - 0.5)) AS huber,
    avg(abs(e)) AS mae, avg(e * e) AS mse
FROM (SELECT *, ln(actual / base_price) - predicted_return AS e FROM ({_MATCHED_PREDICTIONS}) WHERE actual > 0 AND base_price > 0)
GROUP BY ALL
"""

ERROR_MOMENTS = f"""
SELECT series_id, run_id, count(*) AS pairs, avg(residual) AS mean_error, stddev_pop(residual) AS std_error,
    min(residual) AS min_error, max(residual) AS max_error
FROM ({ALIGN_PREDICTIONS}) GROUP BY ALL
"""

ERROR_HISTOGRAM = f"""
WITH ranges AS (
    SELECT series_id, run_id, min_error = max_error AS is_flat, min_error - if(is_flat, 0.5, 0) AS low,
        max_error + if(is_flat, 0.5, 0) AS high, unnest(range(1, 51))::INT AS bin_no
    FROM ({ERROR_MOMENTS})
),
bins AS (
    SELECT *, low + (bin_no - 1) * (high - low) / 50 AS bin_low, low + bin_no * (high - low) / 50 AS bin_high
    FROM ranges
)
SELECT series_id, run_id, bin_no, bin_low, bin_high,
    count(*) FILTER (if(is_flat, bin_no = 26, residual >= bin_low AND (residual < bin_high OR bin_no = 50)))
        AS frequency
FROM bins JOIN ({ALIGN_PREDICTIONS}) USING (series_id, run_id) GROUP BY ALL
"""

ERROR_NORMAL_CURVE = f"""
SELECT series_id, run_id, point_no, min_error + point_no * (max_error - min_error) / 99 AS error_value,
    exp(-0.5 * ((error_value - mean_error) / std_error) ** 2) / (std_error * sqrt(2 * pi()))
        * pairs * (max_error - min_error) / 50 AS expected_frequency
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM ({ERROR_MOMENTS}) WHERE min_error < max_error)
"""

RESIDUAL_BANDS = f"""
SELECT series_id, run_id, base_date, predicted, residual,
    stddev_pop(residual) OVER (PARTITION BY series_id, run_id) AS sigma,
    CASE WHEN abs(residual) <= sigma THEN 'within_1' WHEN abs(residual) <= 2 * sigma THEN 'within_2'
        ELSE 'beyond_2' END AS band
FROM ({ALIGN_PREDICTIONS})
"""

BASELINE_COMPARISON = f"""
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY rmse_ratio NULLS LAST, run_id)::INT AS run_rank FROM (
    SELECT series_id, run_id, count(*) AS pairs, sqrt(avg(residual ** 2 ORDER BY base_date)) AS model_rmse,
        sqrt(avg((actual - base_price) ** 2 ORDER BY base_date)) AS baseline_rmse,
        model_rmse / nullif(baseline_rmse, 0) AS rmse_ratio, model_rmse < baseline_rmse AS beats_baseline
    FROM ({ALIGN_PREDICTIONS}) GROUP BY series_id, run_id
)
"""

_EPOCHS = """
SELECT DISTINCT series_id, run_id, epoch_no, if(isfinite(loss), loss, NULL) AS loss,
    if(isfinite(val_loss), val_loss, NULL) AS val_loss
FROM epoch_log
"""

HISTORY_SUMMARY = f"""
SELECT series_id, run_id, count(*)::INT AS epochs,
    first(loss ORDER BY epoch_no) AS first_loss, first(val_loss ORDER BY epoch_no) AS first_val_loss,
    first_val_loss / nullif(first_loss, 0) AS first_ratio,
    last(loss ORDER BY epoch_no) AS final_loss, last(val_loss ORDER BY epoch_no) AS final_val_loss,
    final_val_loss / nullif(final_loss, 0) AS final_ratio, if(epochs > 15, epochs - 15, NULL) AS stop_marker,
    first(epoch_no ORDER BY val_loss, epoch_no) FILTER (val_loss IS NOT NULL) AS best_epoch,
    min(val_loss) AS best_val_loss
FROM ({_EPOCHS}) GROUP BY series_id, run_id
"""

REPLAY_TRAINING_SCHEDULE = f"""
WITH RECURSIVE logged AS MATERIALIZED (
    SELECT series_id, run_id, epoch_no, coalesce(val_loss, 'inf') AS v,
        row_number() OVER (PARTITION BY series_id, run_id ORDER BY epoch_no) AS step
    FROM ({_EPOCHS})
),
replay AS (
    SELECT DISTINCT series_id, run_id, 0::BIGINT AS step, NULL::INT AS epoch_no, NULL::DOUBLE AS learning_rate,
        0.001::DOUBLE AS next_rate, 0 AS idle_epochs, 'inf'::DOUBLE AS lowest, 'inf'::DOUBLE AS best, 0 AS waited
    FROM logged
    UNION ALL
    SELECT series_id, run_id, logged.step, logged.epoch_no, next_rate,
        if(v >= best - 0.0001 AND waited = 4, greatest(next_rate / 2, 0.000001), next_rate),
        if(v < lowest, 0, idle_epochs + 1), least(v, lowest),
        if(v < best - 0.0001, v, best), if(v < best - 0.0001, 0, (waited + 1) % 5)
    FROM replay JOIN logged USING (series_id, run_id) WHERE logged.step = replay.step + 1 AND idle_epochs < 15
)
SELECT series_id, run_id, epoch_no, learning_rate, idle_epochs, idle_epochs = 15 AS is_stop FROM replay WHERE step > 0
"""
