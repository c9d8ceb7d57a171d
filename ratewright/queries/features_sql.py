"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.features`."""

from ratewright.queries.feed_sql import QUOTE_ORDER, format_each
from ratewright.queries.panel_sql import DAY_ORDER, UPSERT_PANEL, interpolate_sql
from ratewright.schemas import (
    CHANGE_MEASURES,
    FEATURES_SCHEMA,
    FEATURES,
    INDICATORS,
    MEASURES,
)

INDICATOR_LIST = format_each("{0}", INDICATORS)
PRICED_QUOTES = "SELECT DISTINCT * FROM market_quotes WHERE isfinite(close_price)"


def with_indicators(source_sql: str, price: str, window_spec: str) -> str:
    """Return SQL that adds all technical indicators for ``price``. EMAs are computed over the full history."""

    def rolling_expr(agg_expr: str, size: int) -> str:
        return f"if(row_number() OVER w >= {size}, {agg_expr} OVER ({window_spec} ROWS {size - 1} PRECEDING), NULL)"

    def ema_expr(span: int) -> str:
        alpha = f"(2::DOUBLE / {span + 1})"
        return f"list_reduce(list({price}) OVER w, lambda mean, x: (1 - {alpha}) * mean + {alpha} * x)"

    return f"""
    SELECT * EXCLUDE (band), ema12 - ema26 AS macd, 100 * gains / nullif(gains + losses, 0) AS rsi,
        ma20 AS bb_mid, list_stddev_samp(band) AS bb_std, ma20 + 2 * bb_std AS bb_upper, ma20 - 2 * bb_std AS bb_lower
    FROM (
        SELECT *, {", ".join(f"{rolling_expr(f'avg({price})', size)} AS ma{size}" for size in (7, 20, 60))},
            {rolling_expr(f"list({price})", 20)} AS band, {ema_expr(12)} AS ema12, {ema_expr(26)} AS ema26,
            {rolling_expr("avg(gain)", 14)} AS gains, {rolling_expr("avg(loss)", 14)} AS losses
        FROM (
            SELECT *, greatest({price} - lag({price}) OVER w, 0) AS gain,
                greatest(lag({price}) OVER w - {price}, 0) AS loss
            FROM ({source_sql}) WINDOW w AS ({window_spec})
        ) WINDOW w AS ({window_spec})
    )
    """


_LABEL_EXPR = (
    "if(usd_krw > 0 AND later > 0, ln(later / usd_krw), NULL) AS target_return"
)


def features_sql(panel_sql: str) -> str:
    """Return SQL that builds a panel's feature rows, including unlabelled ones."""
    cleaned_sql = f"FROM ({interpolate_sql(panel_sql, MEASURES)}) WHERE {format_each('{0} IS NOT NULL', MEASURES, ' AND ')}"
    return f"""
    SELECT {", ".join(FEATURES_SCHEMA.names)} FROM (
        SELECT *, {_LABEL_EXPR} FROM (
            SELECT *, lead(usd_krw, 7) OVER w AS later,
                {format_each("{0} / nullif(lag({0}) OVER w, 0) - 1 AS {0}_chg", CHANGE_MEASURES)}
            FROM ({with_indicators(cleaned_sql, "usd_krw", DAY_ORDER)}) WINDOW w AS ({DAY_ORDER})
        )
    ) WHERE {format_each("{0} IS NOT NULL", FEATURES, " AND ")}
    """


TECHNICAL_INDICATORS = f"""
SELECT series_id, obs_date, usd_krw, {INDICATOR_LIST} FROM ({with_indicators("FROM macro_panel", "usd_krw", DAY_ORDER)})
"""

LATEST_INDICATORS = f"""
SELECT series_id, obs_date, row_number() OVER ({DAY_ORDER} DESC) AS row_no, usd_krw, {INDICATOR_LIST}
FROM ({TECHNICAL_INDICATORS}) QUALIFY row_no <= 5
"""

FORWARD_LOG_RETURN = f"""
SELECT series_id, obs_date, usd_krw, target_date, {_LABEL_EXPR} FROM (
    SELECT *, lead(obs_date, 7) OVER w AS target_date, lead(usd_krw, 7) OVER w AS later
    FROM macro_panel WINDOW w AS ({DAY_ORDER})
)
"""


def _quote_indicators_sql(columns: str) -> str:
    indicators_sql = with_indicators(PRICED_QUOTES, "close_price", QUOTE_ORDER)
    return f"SELECT quote_id, series_id, instrument, obs_date, close_price, {columns} FROM ({indicators_sql})"


QUOTE_MOVING_AVERAGES = _quote_indicators_sql("ma7, ma20, ma60")
QUOTE_EMA_MACD = _quote_indicators_sql("ema12, ema26, macd")
QUOTE_RSI = _quote_indicators_sql("gain, loss, rsi")
QUOTE_BOLLINGER_BANDS = _quote_indicators_sql("bb_mid, bb_std, bb_upper, bb_lower")

SCORING_FEATURES = features_sql("FROM macro_panel")
BUILD_FEATURES = f"FROM ({SCORING_FEATURES}) WHERE target_return IS NOT NULL"
REFRESH_TOUCHED_FEATURES = (
    f"FROM ({features_sql(UPSERT_PANEL)}) WHERE target_return IS NOT NULL"
)
