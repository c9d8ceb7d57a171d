"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.serving`."""

from ratewright.queries.evaluation_sql import ALIGN_PREDICTIONS, FORECAST_METRICS
from ratewright.queries.feed_sql import TODAY
from ratewright.schemas import FEATURES, RUNS_SCHEMA


def _list_tail_sql(list_expr: str, length: int) -> str:
    return f"coalesce({list_expr}[greatest(len({list_expr}) - {length - 1}, 1):], [])"


def _format_decimal_sql(value: str, places: int) -> str:
    """Build SQL to format a number. ``printf`` rounds exact ties to even, so an offset forces half-up rounding."""
    abs_expr = f"abs({value}) + if(abs({value}) * {2 ** (places + 1)} % 2 = 1, 1e-{places + 1}, 0)"
    return f"if(isfinite({value}), if({value} < 0, '-', '') || printf('%.{places}f', {abs_expr}), NULL)"


def _parse_date_sql(text: str) -> str:
    is_valid_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"if({is_valid_format}, try_cast({text} AS DATE), NULL)"


def _format_midnight_sql(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y-%m-%dT00:00:00')"


_RUNS = f"SELECT *, {_list_tail_sql('predicted_rates', 7)} AS horizon_rates FROM run_history"

NEWEST_RUNS = f"""
SELECT * FROM ({_RUNS}) WHERE trained_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY trained_date DESC, run_id DESC) = 1
"""

PUBLISH_RUNS = f"""
SELECT series_id, run_id, '2025-11-06T03:00:00' AS trained_date, 'Bi-LSTM' AS model_type, 60 AS window_size,
    7 AS forecast_days, rmse, r2_score, predicted_rates, actual_rates, dates, pairs AS test_data_count,
    {list(FEATURES)} AS features_used, data_range
FROM ({FORECAST_METRICS})
JOIN (
    SELECT series_id, run_id, list(predicted ORDER BY base_date) AS predicted_rates,
        list(actual ORDER BY base_date) AS actual_rates, list({_format_midnight_sql("target_date")} ORDER BY base_date) AS dates
    FROM ({ALIGN_PREDICTIONS}) GROUP BY ALL
) USING (series_id, run_id)
JOIN (
    SELECT series_id,
        struct_pack(start_date := {_format_midnight_sql("min(obs_date)")}, end_date := {_format_midnight_sql("max(obs_date)")}) AS data_range
    FROM macro_panel GROUP BY ALL
) USING (series_id)
WHERE run_id NOT IN (SELECT run_id FROM run_history)
"""

EXPORT_RUN_DOCUMENTS = """
SELECT * REPLACE (
    if(isfinite(rmse), rmse, NULL) AS rmse, if(isfinite(r2_score), r2_score, NULL) AS r2_score,
    list_transform(predicted_rates, lambda x: if(isfinite(x), x, NULL)) AS predicted_rates,
    list_transform(actual_rates, lambda x: if(isfinite(x), x, NULL)) AS actual_rates
) FROM run_history
"""

LATEST_RUN = f"""
SELECT series_id, run_id, trained_date, model_type, rmse, r2_score, predicted_rates,
    train_data_count, val_data_count, test_data_count
FROM ({NEWEST_RUNS})
"""

_SCORECARD = f"""
{_format_decimal_sql("rmse", 2)} AS rmse_text, {_format_decimal_sql("r2_score", 4)} AS r2_text,
coalesce(nullif(model_type, ''), 'Bi-LSTM') AS model_name,
strftime({_parse_date_sql("left(trained_date, 10)")}, '%-m월 %-d일') AS trained_label
"""

RUN_SCORECARD = f"SELECT run_id, series_id, {_SCORECARD} FROM run_history"

DASHBOARD_SNAPSHOT = f"""
SELECT series_id, run_id, {_SCORECARD}, {_format_decimal_sql("horizon_rates[1]", 2)} AS default_rate,
    list_transform(range(len(horizon_rates)), lambda day: {TODAY} + day::INT) AS horizon_dates, horizon_rates,
    {_list_tail_sql("dates", 60)} AS tail_dates, {_list_tail_sql("actual_rates", 60)} AS tail_actual,
    {_list_tail_sql("predicted_rates", 60)} AS tail_predicted
FROM ({NEWEST_RUNS})
"""

FORECAST_HORIZON = f"""
SELECT series_id, day_number, run_id, {TODAY} + day_number - 1 AS forecast_date,
    horizon_rates[day_number] AS predicted_rate
FROM (SELECT *, unnest(generate_series(1, len(horizon_rates)))::INT AS day_number FROM ({NEWEST_RUNS}))
"""

PERFORMANCE_TAIL = f"""
SELECT series_id, point_no, run_id, tail_dates[point_no] AS date_text, tail_actual[point_no] AS actual_rate,
    tail_predicted[point_no] AS predicted_rate
FROM (
    SELECT *,
        unnest(generate_series(1, greatest(len(tail_dates), len(tail_actual), len(tail_predicted))))::INT AS point_no
    FROM ({DASHBOARD_SNAPSHOT})
)
"""

_USABLE_RATES = """
if(len(list_filter(horizon_rates, lambda x: isfinite(x))) = nullif(len(horizon_rates), 0), horizon_rates, NULL)
"""

HORIZON_STATS = f"""
SELECT run_id, series_id, len(horizon_rates)::INT AS horizon_days, list_min(rates) AS min_rate,
    list_max(rates) AS max_rate, list_avg(rates) AS avg_rate, list_position(rates, list_min(rates)) AS day_number
FROM (SELECT *, {_USABLE_RATES} AS rates FROM ({_RUNS}))
"""

_RUN_DAY = _parse_date_sql("left(trained_date, 10)")

AUDIT_RUN_HISTORY = f"""
WITH scores AS (
    SELECT run_id, count(*) AS pairs, sqrt(avg((actual - predicted) ** 2)) AS recomputed_rmse,
        avg(abs(actual - predicted)) AS recomputed_mae,
        CASE WHEN pairs = 1 THEN NULL WHEN min(actual) = max(actual) THEN (recomputed_mae = 0)::DOUBLE
            ELSE 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS recomputed_r2
    FROM (SELECT run_id, unnest(actual_rates) AS actual, unnest(predicted_rates) AS predicted FROM run_history)
    WHERE isfinite(actual) AND isfinite(predicted) GROUP BY run_id
)
SELECT run_id, series_id, coalesce(pairs, 0) AS pairs, recomputed_rmse, recomputed_mae, recomputed_r2,
    if(isfinite(rmse - recomputed_rmse), rmse - recomputed_rmse, NULL) AS rmse_gap,
    if(isfinite(r2_score - recomputed_r2), r2_score - recomputed_r2, NULL) AS r2_gap,
    nullif(min(run_id) OVER (PARTITION BY {", ".join(RUNS_SCHEMA.names[1:])}), run_id) AS duplicate_of,
    list_filter([
        if({_RUN_DAY} IS NULL, 'undated', NULL),
        if(len(predicted_rates) > 0, NULL, 'empty'),
        if([coalesce(len(predicted_rates), 0), coalesce(len(actual_rates), 0), coalesce(len(dates), 0)]
            = [test_data_count, test_data_count, test_data_count], NULL, 'unequal_lengths'),
        if(len(list_filter(list_concat(predicted_rates, actual_rates), lambda x: isfinite(x) IS NOT TRUE)) > 0,
            'bad_rates', NULL),
        if(isfinite(rmse) AND isfinite(r2_score), NULL, 'bad_metrics')
    ], lambda finding: finding IS NOT NULL) AS findings
FROM run_history LEFT JOIN scores USING (run_id)
"""

PUBLISHED_FORECAST_ACCURACY = f"""
WITH shown AS (
    SELECT series_id, {_RUN_DAY} AS run_day, horizon_rates FROM ({_RUNS}) WHERE run_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, run_day ORDER BY trained_date DESC, run_id DESC) = 1
), forecasts AS (
    SELECT series_id, run_day, unnest(horizon_rates) AS forecast,
        generate_subscripts(horizon_rates, 1)::INT AS day_number
    FROM shown
), errors AS (
    SELECT forecasts.series_id, day_number, later.usd_krw - earlier.usd_krw AS baseline_error,
        if(baseline_error IS NULL, NULL, later.usd_krw - forecast) AS miss
    FROM forecasts
    ASOF LEFT JOIN macro_panel earlier ON forecasts.series_id = earlier.series_id AND run_day > earlier.obs_date
    LEFT JOIN macro_panel later ON forecasts.series_id = later.series_id AND run_day + day_number - 1 = later.obs_date
    WHERE isfinite(forecast)
)
SELECT series_id, day_number, count(*) AS forecasts, count(miss) AS settled, avg(miss) AS mean_error,
    avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse, sqrt(avg(baseline_error ** 2)) AS baseline_rmse
FROM errors GROUP BY ALL
"""

_PARSED_REQUESTS = f"""
SELECT request_id, series_id, requested_at, {_parse_date_sql("day")} AS parsed_date,
    if(regexp_full_match(rate, '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?') AND isfinite(try_cast(rate AS DOUBLE)),
        try_cast(rate AS DOUBLE), NULL) AS parsed_rate
FROM (SELECT DISTINCT *, trim(current_rate, ' ') AS rate, trim(travel_date, ' ') AS day FROM advice_requests)
"""


def _validate_requests_sql(join_clause: str) -> str:
    return f"""
    SELECT request.*, run_id, {_USABLE_RATES} AS usable_rates,
        CASE WHEN parsed_rate IS NULL OR parsed_rate = 0 THEN 'bad_rate' WHEN parsed_date IS NULL THEN 'bad_date'
            WHEN usable_rates IS NULL THEN 'no_forecast' END AS reason
    FROM ({_PARSED_REQUESTS}) request {join_clause}
    """


def _advice_sql(validated_query: str) -> str:
    return f"""
    SELECT *, list_min(rates) AS min_rate, list_max(rates) AS max_rate, list_avg(rates) AS avg_rate,
        CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN parsed_rate - min_rate > 1 THEN 'wait'
            WHEN parsed_rate - min_rate < -1 THEN 'now' ELSE 'neutral' END AS advice,
        if(advice = 'neutral', NULL, 100 * abs(parsed_rate - min_rate)) AS amount,
        if(advice = 'wait', list_position(rates, min_rate), NULL) AS day_number,
        requested_at::DATE + day_number - 1 AS best_date
    FROM (SELECT *, if(reason IS NULL, usable_rates, NULL) AS rates FROM ({validated_query}))
    """


_VALIDATED_WITH_LATEST_RUN = _validate_requests_sql(
    f"LEFT JOIN ({NEWEST_RUNS}) USING (series_id)"
)
_VALIDATED_WITH_ASOF_RUN = _validate_requests_sql(f"""
    LEFT JOIN ({_RUNS}) run
        ON request.series_id = run.series_id AND trained_date <= strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%f')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trained_date DESC, run_id DESC) = 1
    """)
_ADVICE_COLUMNS = (
    "advice, reason, min_rate, max_rate, avg_rate, amount, day_number, best_date"
)

VALIDATE_REQUESTS = f"""
SELECT request_id, series_id, parsed_rate, parsed_date, reason IS NULL AS is_valid, reason FROM ({_VALIDATED_WITH_LATEST_RUN})
"""

REQUEST_DEFAULTS = f"""
SELECT request_id, series_id, if(rate_blank, {_format_decimal_sql("horizon_rates[1]", 2)}, current_rate) AS current_rate,
    if(date_blank, (requested_at::DATE + 7)::VARCHAR, travel_date) AS travel_date, rate_blank, date_blank
FROM (
    SELECT DISTINCT *, coalesce(trim(current_rate, ' '), '') = '' AS rate_blank,
        coalesce(trim(travel_date, ' '), '') = '' AS date_blank
    FROM advice_requests
) LEFT JOIN ({NEWEST_RUNS}) USING (series_id)
"""

EXCHANGE_ADVICE = f"SELECT request_id, series_id, {_ADVICE_COLUMNS} FROM ({_advice_sql(_VALIDATED_WITH_LATEST_RUN)})"

ADVICE_MESSAGES = f"""
SELECT request_id, series_id, advice, CASE coalesce(reason, advice)
    WHEN 'wait' THEN 'Wait: the rate should fall to ' || {_format_decimal_sql("min_rate", 2)} || ' on day ' || day_number
        || ' (' || best_date || '), saving ' || {_format_decimal_sql("amount", 2)} || ' won per 100 dollars.'
    WHEN 'now' THEN 'Exchange now: the rate should average ' || {_format_decimal_sql("avg_rate", 2)}
        || ', and waiting costs ' || {_format_decimal_sql("amount", 2)} || ' won per 100 dollars.'
    WHEN 'neutral' THEN 'Exchange whenever it suits you: the rate should stay from ' || {_format_decimal_sql("min_rate", 2)}
        || ' to ' || {_format_decimal_sql("max_rate", 2)} || '.'
    WHEN 'bad_rate' THEN 'Enter the current rate as a number other than zero.'
    WHEN 'bad_date' THEN 'Enter the travel date as yyyy-mm-dd.'
    ELSE 'No forecast is available yet.' END AS message
FROM ({EXCHANGE_ADVICE})
"""

ADVICE_AT_REQUEST_TIME = f"SELECT request_id, series_id, run_id, {_ADVICE_COLUMNS} FROM ({_advice_sql(_VALIDATED_WITH_ASOF_RUN)})"

ADVICE_OUTCOMES = f"""
WITH waits AS (
    SELECT wait.*, usd_krw, coalesce(best_date <= last_date, false) AS is_settled
    FROM (FROM ({_advice_sql(_VALIDATED_WITH_ASOF_RUN)}) WHERE advice = 'wait') wait
    ASOF LEFT JOIN (SELECT *, max(obs_date) OVER (PARTITION BY series_id) AS last_date FROM macro_panel) stored
        ON wait.series_id = stored.series_id AND best_date >= obs_date
)
SELECT series_id, count(*) AS waits, count(*) FILTER (is_settled) AS settled,
    count(*) FILTER (is_settled AND usd_krw < parsed_rate) AS paid_off,
    sum(if(is_settled, amount, 0)) AS expected_saving,
    sum(if(is_settled, 100 * (parsed_rate - usd_krw), 0)) AS realised_saving
FROM waits GROUP BY ALL
"""
