"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.feed`."""

from ratewright.schemas import (
    COLLECTED_MEASURES,
    MARKET_MEASURES,
    MEASURES,
    RATE_MEASURES,
)

FIRST_DAY = "DATE '2010-11-10'"
TODAY = "DATE '2025-11-06'"
QUOTE_ORDER = (
    "PARTITION BY series_id, instrument ORDER BY obs_date, fetched_at, quote_id"
)


def format_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def latest_observations_sql(predicate: str = "true") -> str:
    """Return SQL for the latest finite observation matching ``predicate`` per series, instrument and day."""
    return f"""
    SELECT * FROM (
        SELECT series_id, instrument, obs_date, close_price AS value, fetched_at, quote_id AS id, 'market' AS kind
        FROM market_quotes
        UNION ALL
        SELECT series_id, instrument, obs_date, rate_value, fetched_at, reading_id, 'rate' FROM rate_readings
    ) JOIN instruments USING (instrument, kind)
    WHERE isfinite(value) AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY series_id, instrument, obs_date ORDER BY fetched_at DESC, id DESC) = 1
    """


def date_range_predicate(start: str, end: str) -> str:
    """Return the SQL predicate for a load's date range. ``end`` is inclusive for rates and exclusive for quotes."""
    return f"obs_date >= {start} AND (obs_date < {end} OR kind = 'rate' AND obs_date = {end})"


def pivot_market_sql(observations: str) -> str:
    """Return SQL that pivots a relation's market observations into one column per measure."""
    columns = format_each(
        "max(value) FILTER (measure_name = '{0}') AS {0}", MARKET_MEASURES
    )
    return f"SELECT series_id, obs_date, {columns} FROM {observations} WHERE kind = 'market' GROUP BY ALL"


def with_rates(source_sql: str, observations: str, look_ahead: bool = True) -> str:
    """Return SQL that as-of joins each rate, falling back to its first observation if ``look_ahead`` is set."""
    joins = format_each(
        f"""
        ASOF LEFT JOIN (FROM {observations} WHERE measure_name = '{{0}}') latest_{{0}}
            ON day.series_id = latest_{{0}}.series_id AND day.obs_date >= latest_{{0}}.obs_date
        LEFT JOIN (
            SELECT series_id, arg_min(value, obs_date) AS value FROM {observations}
            WHERE measure_name = '{{0}}' AND {look_ahead} GROUP BY ALL
        ) first_{{0}} ON day.series_id = first_{{0}}.series_id
        """,
        RATE_MEASURES,
        "",
    )
    rate_columns = format_each(
        "coalesce(latest_{0}.value, first_{0}.value) AS {0}", RATE_MEASURES
    )
    return f"SELECT *, us_rate - kr_rate AS ird FROM (SELECT day.*, {rate_columns} FROM ({source_sql}) day {joins})"


def with_volatility(source_sql: str) -> str:
    """Return SQL that adds KOSPI volatility to gap-filled rows and drops those with any null measure."""
    return f"""
    SELECT series_id, obs_date, {format_each("{0}", MEASURES)} FROM (
        SELECT *, coalesce(100 * abs(kospi_index / nullif(lag(kospi_index) OVER w, 0) - 1), 0) AS kospi_volatility
        FROM ({source_sql}) WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
    ) WHERE {format_each("{0} IS NOT NULL", MEASURES, " AND ")}
    """


CLOSES = latest_observations_sql("kind = 'market'")
RECENT_OBSERVATIONS = latest_observations_sql(date_range_predicate(FIRST_DAY, TODAY))

SCAN_MARKET_QUOTES = f"""
SELECT series_id, instrument, obs_date, measure_name, display_name, value AS close_price
FROM ({RECENT_OBSERVATIONS}) WHERE kind = 'market'
"""

SCAN_RATE_SERIES = f"""
SELECT series_id, instrument, obs_date, measure_name, display_name, value AS rate_value
FROM ({RECENT_OBSERVATIONS}) WHERE kind = 'rate'
"""

SOURCE_COUNTS = f"""
WITH series AS (SELECT series_id FROM market_quotes UNION SELECT series_id FROM rate_readings),
requested AS (
    SELECT series_id, unnest((SELECT list(struct_pack(instrument, kind)) FROM instruments), recursive := true)
    FROM series
),
days AS (
    SELECT series_id, instrument, kind, count(obs_date) AS observed_days
    FROM requested LEFT JOIN ({RECENT_OBSERVATIONS}) USING (series_id, instrument, kind) GROUP BY ALL
)
SELECT *, observed_days > 0 AS is_found,
    (count(*) FILTER (kind = 'market' AND observed_days > 0) OVER (PARTITION BY series_id))::INT AS market_found
FROM days
"""


def collection_ranges(panel_table: str, run_date: str) -> str:
    """Return SQL for each series' high-water mark and the date range to load on ``run_date``."""
    return f"""
    SELECT series_id, last_date,
        CASE WHEN last_date IS NULL THEN 'initial' WHEN last_date + 1 >= {run_date} THEN 'current'
            ELSE 'incremental' END AS load_mode,
        CASE load_mode WHEN 'initial' THEN {run_date} - 5475 WHEN 'incremental' THEN last_date + 1 END AS start_date,
        CASE WHEN load_mode <> 'current' THEN {run_date} END AS end_date
    FROM (SELECT series_id FROM market_quotes UNION SELECT series_id FROM rate_readings)
    FULL JOIN (SELECT series_id, max(obs_date) AS last_date FROM {panel_table} GROUP BY ALL) USING (series_id)
    """


INCREMENTAL_RANGE = collection_ranges("macro_panel", TODAY)

HELD_BACK_SERIES = f"""
SELECT series_id, list_filter(requested, lambda code: code NOT IN delivered) AS missing FROM (
    SELECT series_id, list(DISTINCT instrument) AS delivered,
        (SELECT list(instrument ORDER BY list_position({list(COLLECTED_MEASURES)}, measure_name)) FROM instruments)
            AS requested
    FROM ({latest_observations_sql()}) JOIN ({INCREMENTAL_RANGE}) USING (series_id)
    WHERE {date_range_predicate("start_date", "end_date")} GROUP BY series_id
) WHERE len(missing) > 0
"""

MISSED_REVISIONS = f"""
WITH compared AS (
    SELECT series_id, obs_date, measure_name, fetched_at, updated_at, value AS latest_value,
        CASE measure_name {format_each("WHEN '{0}' THEN {0}", MARKET_MEASURES, " ")} END AS stored_value
    FROM ({CLOSES})
    JOIN (SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date FROM macro_panel GROUP BY ALL)
        USING (series_id)
    LEFT JOIN macro_panel USING (series_id, obs_date)
    WHERE obs_date BETWEEN first_date AND last_date
)
SELECT series_id, obs_date, measure_name, if(updated_at IS NULL, 'missing_row', 'revised') AS finding,
    stored_value, latest_value
FROM compared WHERE updated_at IS NULL OR fetched_at > updated_at AND stored_value IS DISTINCT FROM latest_value
"""

ALIGN_MARKET_SERIES = pivot_market_sql(f"({CLOSES})")

_CALENDAR = f"""
SELECT series_id, unnest(generate_series({FIRST_DAY}, {TODAY}, INTERVAL 1 DAY))::DATE AS obs_date
FROM (SELECT DISTINCT series_id FROM readings)
"""

DAILY_RATE_CALENDAR = f"""
WITH readings AS MATERIALIZED (FROM ({RECENT_OBSERVATIONS}) WHERE kind = 'rate')
SELECT series_id, obs_date, us_rate, kr_rate, ird, ust_spread FROM ({with_rates(_CALENDAR, "readings")})
"""

ASOF_JOIN_RATES = f"""
WITH readings AS MATERIALIZED ({latest_observations_sql("kind = 'rate'")})
SELECT quote_id, series_id, instrument, obs_date, us_rate, kr_rate, ird, ust_spread
FROM ({with_rates("SELECT DISTINCT quote_id, series_id, instrument, obs_date FROM market_quotes", "readings")})
"""

_FORWARD_FILLED_PRICES = f"""
SELECT series_id, obs_date, {format_each("last_value({0} IGNORE NULLS) OVER w AS {0}", MARKET_MEASURES)}
FROM ({pivot_market_sql("observations")}) WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
"""

CAUSAL_PANEL = f"""
WITH observations AS MATERIALIZED ({RECENT_OBSERVATIONS})
{with_volatility(with_rates(_FORWARD_FILLED_PRICES, "observations", look_ahead=False))}
"""

FILL_QUOTE_GAPS = f"""
WITH numbered AS (
    SELECT *, if(isfinite(close_price), close_price, NULL) AS price, row_number() OVER ({QUOTE_ORDER}) AS r
    FROM (SELECT DISTINCT * FROM market_quotes)
),
neighbours AS (
    SELECT *, last_value(price IGNORE NULLS) OVER past AS a, first_value(price IGNORE NULLS) OVER future AS b,
        max(r) FILTER (price IS NOT NULL) OVER past AS p, min(r) FILTER (price IS NOT NULL) OVER future AS q
    FROM numbered
    WINDOW past AS ({QUOTE_ORDER}), future AS ({QUOTE_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT quote_id, series_id, instrument, obs_date, a AS forward_filled, b AS backward_filled,
    if(price IS NOT NULL OR b IS NULL, a, a + (b - a) * (r - p) / (q - p)) AS interpolated
FROM neighbours
"""

DAILY_RETURNS_VOLATILITY = f"""
SELECT *, coalesce(100 * abs(pct_change), 0) AS volatility FROM (
    SELECT series_id, instrument, obs_date, value AS close_price,
        value / nullif(lag(value) OVER (PARTITION BY series_id, instrument ORDER BY obs_date), 0) - 1 AS pct_change
    FROM ({CLOSES})
)
"""
