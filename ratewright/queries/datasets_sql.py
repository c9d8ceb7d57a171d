"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.datasets`."""

from ratewright.queries.features_sql import BUILD_FEATURES, PRICED_QUOTES
from ratewright.queries.feed_sql import QUOTE_ORDER, format_each
from ratewright.queries.panel_sql import DAY_ORDER
from ratewright.schemas import FEATURES, LABEL, MEASURES


def with_row_index(source_sql: str, window_spec: str = DAY_ORDER) -> str:
    """Return SQL that adds each row's zero-based index ``i`` within its partition and the partition size ``n``."""
    unbounded_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return f"SELECT *, row_number() OVER ({window_spec}) - 1 AS i, count(*) OVER ({unbounded_window}) AS n FROM ({source_sql})"


def _min_max_template(fit_predicate: str = "true", noise: float = 0) -> str:
    min_expr, max_expr = (
        f"{agg}({{0}}) FILTER ({fit_predicate}) OVER (PARTITION BY series_id)"
        for agg in ("min", "max")
    )
    return f"({{0}} - {min_expr}) / if({max_expr} - {min_expr} <= {noise}, 1, {max_expr} - {min_expr})"


_THREE_WAY_SPLIT_EXPR = "CASE WHEN i < floor(0.72 * n) THEN 'train' WHEN i < floor(0.9 * n) THEN 'validation' ELSE 'test' END"

WINDOW_SCALED_SEQUENCES = f"""
WITH windows AS (
    SELECT *, list([{format_each("{0}", FEATURES)}]) OVER w AS cells,
        [{format_each("min({0}) OVER w", FEATURES)}] AS low, [{format_each("max({0}) OVER w", FEATURES)}] AS high
    FROM ({with_row_index(BUILD_FEATURES)}) WINDOW w AS ({DAY_ORDER} ROWS 59 PRECEDING)
)
SELECT series_id, i - 59 AS sample_idx, obs_date AS base_date, target_return AS label,
    list_transform(cells, lambda line: list_transform(
        line, lambda x, k: if(high[k] - low[k] < 1e-8, 0, (x - low[k]) / (high[k] - low[k]))
    )) AS window_values
FROM windows WHERE i BETWEEN 59 AND n - 2
"""

GLOBAL_SCALED_SEQUENCES = f"""
WITH scaled AS (
    SELECT series_id, obs_date, i, n, [{format_each(_min_max_template(noise=1e-9), FEATURES)}] AS line,
        {_min_max_template(noise=1e-9).format(LABEL)} AS y
    FROM ({with_row_index(BUILD_FEATURES)})
)
SELECT series_id, i - 59 AS sample_idx, obs_date AS base_date, lead(y) OVER ({DAY_ORDER}) AS label,
    list(line) OVER ({DAY_ORDER} ROWS 59 PRECEDING) AS window_values
FROM scaled QUALIFY i BETWEEN 59 AND n - 2
"""

MINMAX_FIT = f"""
SELECT series_id, feature_name, list_position({list(FEATURES)}, feature_name) - 1 AS feature_pos,
    min(x) AS min_value, max(x) AS max_value
FROM ({BUILD_FEATURES}) UNPIVOT (x FOR feature_name IN ({format_each("{0}", FEATURES)}, {LABEL})) GROUP BY ALL
"""

MINMAX_SCALE = f"SELECT series_id, obs_date, {format_each(_min_max_template() + ' AS {0}', MEASURES)} FROM macro_panel"

TRAIN_FITTED_SCALING = f"""
SELECT series_id, obs_date, is_train, {format_each(_min_max_template("is_train") + " AS {0}", MEASURES)}
FROM (SELECT *, i < floor(0.72 * n) AS is_train FROM ({with_row_index("FROM macro_panel")}))
"""

SPLIT_THREE_WAY = f"""
SELECT series_id, obs_date, i AS sample_idx, {_THREE_WAY_SPLIT_EXPR} AS split_name FROM ({with_row_index("FROM macro_panel")})
"""

SPLIT_HOLDOUT = f"""
SELECT series_id, obs_date, i AS sample_idx,
    CASE WHEN i < floor(0.8 * floor(0.9 * n)) THEN 'train' WHEN i < floor(0.9 * n) THEN 'validation'
        ELSE 'test' END AS split_name
FROM ({with_row_index("FROM macro_panel")})
"""

SPLIT_WITH_GAP = f"""
SELECT quote_id, series_id, instrument, obs_date, close_price, i AS sample_idx,
    CASE WHEN i < floor(0.72 * n) - 7 THEN 'train'
        WHEN i >= floor(0.72 * n) AND i < floor(0.9 * n) - 7 THEN 'validation'
        WHEN i >= floor(0.9 * n) THEN 'test' ELSE 'gap' END AS split_name
FROM ({with_row_index(PRICED_QUOTES, QUOTE_ORDER)})
"""

_SAMPLE_LABELS = f"""
SELECT series_id, obs_date, {_min_max_template().format(LABEL)} AS y
FROM ({BUILD_FEATURES}) QUALIFY row_number() OVER ({DAY_ORDER}) > 60
"""

SPLIT_STATISTICS = f"""
WITH assigned AS (SELECT *, {_THREE_WAY_SPLIT_EXPR} AS split_name FROM ({with_row_index(_SAMPLE_LABELS)}))
SELECT series_id, split_name, count(*) AS samples, 100 * count(*) / max(n) AS share_pct,
    avg(y) AS label_mean, stddev_pop(y) AS label_std, stddev_pop(step) AS volatility
FROM (SELECT *, y - lag(y) OVER (PARTITION BY series_id, split_name ORDER BY obs_date) AS step FROM assigned)
GROUP BY ALL
"""

APPROX_SPLIT_DATES = f"""
SELECT series_id, count(*) AS quotes, min(obs_date) FILTER (i + 1 >= floor(0.72 * n)) AS train_end,
    min(obs_date) FILTER (i + 1 >= floor(0.9 * n)) AS validation_end
FROM ({with_row_index(PRICED_QUOTES)}) GROUP BY ALL
"""
