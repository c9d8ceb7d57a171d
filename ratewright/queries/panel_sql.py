"""DuckDB SQL equivalents of the queries in :mod:`ratewright.queries.panel`."""

from ratewright.queries.feed_sql import (
    RECENT_OBSERVATIONS,
    TODAY,
    collection_ranges,
    latest_observations_sql,
    date_range_predicate,
    format_each,
    pivot_market_sql,
    with_rates,
    with_volatility,
)
from ratewright.schemas import COLLECTED_MEASURES, MARKET_MEASURES, MEASURES

MEASURE_LIST = format_each("{0}", MEASURES)
DAY_ORDER = "PARTITION BY series_id ORDER BY obs_date"


def interpolate_sql(
    source_sql: str, columns: tuple[str, ...], fill_leading: bool = False
) -> str:
    """Return SQL that linearly interpolates nulls in ``columns`` by row position."""
    neighbour_exprs = format_each(
        """last_value(if({0} IS NULL, NULL, struct_pack(r, x := {0})) IGNORE NULLS) OVER past AS a_{0},
        first_value(if({0} IS NULL, NULL, struct_pack(r, x := {0})) IGNORE NULLS) OVER future AS b_{0}""",
        columns,
    )
    interpolation_expr = (
        "a_{0}.x + (b_{0}.x - a_{0}.x) * (r - a_{0}.r) / (b_{0}.r - a_{0}.r)"
    )
    fallback_exprs = "a_{0}.x, b_{0}.x" if fill_leading else "a_{0}.x"
    return f"""
    SELECT * EXCLUDE (r, {format_each("a_{0}, b_{0}", columns)})
        REPLACE ({format_each(f"coalesce({{0}}, {interpolation_expr}, {fallback_exprs}) AS {{0}}", columns)})
    FROM (
        SELECT *, {neighbour_exprs} FROM (SELECT *, row_number() OVER ({DAY_ORDER}) AS r FROM ({source_sql}))
        WINDOW past AS ({DAY_ORDER}), future AS ({DAY_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )
    """


def build_panel_sql(observations_sql: str) -> str:
    """Return SQL that builds panel rows from a query of deduplicated observations."""
    prices_sql = interpolate_sql(
        pivot_market_sql("observations"), MARKET_MEASURES, fill_leading=True
    )
    return f"WITH observations AS MATERIALIZED ({observations_sql}) {with_volatility(with_rates(prices_sql, 'observations'))}"


def incremental_rows_sql(
    panel_table: str,
    run_date: str,
    predicate: str = "true",
    from_stored_values: bool = False,
) -> str:
    """Return SQL for the rows that an incremental load on ``run_date`` inserts into ``panel_table``."""
    observations_sql = f"""
    SELECT series_id, obs_date, measure_name, kind, value
    FROM ({latest_observations_sql(predicate)}) JOIN ranges USING (series_id) WHERE {date_range_predicate("start_date", "end_date")}
    UNION ALL
    SELECT series_id, obs_date, measure_name, kind, value
    FROM (FROM {panel_table} UNPIVOT (value FOR measure_name IN ({format_each("{0}", COLLECTED_MEASURES)})))
    JOIN ranges USING (series_id) JOIN instruments USING (measure_name)
    WHERE obs_date = last_date AND {from_stored_values}
    """
    return f"""
    WITH ranges AS MATERIALIZED ({collection_ranges(panel_table, run_date)})
    SELECT series_id, obs_date, {MEASURE_LIST}
    FROM ({build_panel_sql(observations_sql)}) JOIN ranges USING (series_id) WHERE obs_date >= start_date
    """


INITIAL_PANEL_LOAD = build_panel_sql(RECENT_OBSERVATIONS)

INCREMENTAL_PANEL_UPDATE = f"""
SELECT * FROM macro_panel
UNION ALL
SELECT *, TIMESTAMP '2025-11-06 03:00:00', TIMESTAMP '2025-11-06 03:00:00' FROM ({incremental_rows_sql("macro_panel", TODAY)})
"""

CONTINUOUS_PANEL_UPDATE = incremental_rows_sql(
    "macro_panel", TODAY, from_stored_values=True
)

BACKFILL_PANEL_RANGE = f"""
WITH batch AS MATERIALIZED (
    SELECT *, TIMESTAMP '2025-11-06 04:00:00' AS written_at
    FROM ({build_panel_sql(latest_observations_sql(date_range_predicate("DATE '2025-09-01'", TODAY)))})
)
SELECT macro_panel.* FROM macro_panel ANTI JOIN batch USING (series_id, obs_date)
UNION ALL
SELECT batch.* EXCLUDE (written_at), coalesce(created_at, written_at),
    if({format_each("batch.{0} IS DISTINCT FROM macro_panel.{0}", MEASURES, " OR ")}, written_at, updated_at)
FROM batch LEFT JOIN macro_panel USING (series_id, obs_date)
"""


def _cycle_cte(number: int) -> str:
    run_date = f"(DATE '2025-10-09' + {4 * number})"
    new_rows_sql = incremental_rows_sql(
        f"panel{number}",
        run_date,
        f"fetched_at::DATE <= {run_date}",
        from_stored_values=True,
    )
    return f"panel{number + 1} AS MATERIALIZED (FROM panel{number} UNION ALL SELECT *, {run_date} FROM ({new_rows_sql}))"


CATCH_UP_MISSED_CYCLES = f"""
WITH panel0 AS (SELECT series_id, obs_date, {MEASURE_LIST}, NULL::DATE AS cycle_date FROM macro_panel),
{", ".join(map(_cycle_cte, range(8)))}
SELECT series_id, obs_date, cycle_date, {MEASURE_LIST} FROM panel8 WHERE cycle_date IS NOT NULL
"""

UPSERT_PANEL = f"""
WITH writes AS (
    SELECT *, false AS is_staged FROM macro_panel
    UNION ALL BY NAME
    SELECT DISTINCT *, staged_at AS created_at, staged_at AS updated_at, true AS is_staged
    FROM panel_batches WHERE usd_krw IS NOT NULL
),
steps AS (
    SELECT *, row_number() OVER w AS step, {format_each("{0} IS DISTINCT FROM lag({0}) OVER w", MEASURES, " OR ")} AS changed
    FROM writes WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY is_staged, staged_at, batch_id)
)
SELECT series_id, obs_date, {format_each("last({0} ORDER BY step) AS {0}", MEASURES)},
    first(created_at ORDER BY step) AS created_at, last(updated_at ORDER BY step) FILTER (changed) AS updated_at
FROM steps GROUP BY ALL
"""

PANEL_SUMMARY = """
SELECT series_id, count(*) AS total_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
    avg(usd_krw) AS avg_usd_krw, min(usd_krw) AS min_usd_krw, max(usd_krw) AS max_usd_krw,
    total_rows / 365 AS years_covered, greatest(0, total_rows - 30 - 7 + 1) AS samples,
    floor(0.8 * samples)::BIGINT AS train_samples, samples - train_samples AS test_samples
FROM macro_panel GROUP BY series_id
"""

_NEWEST_FIRST = f"series_id, obs_date, row_number() OVER ({DAY_ORDER} DESC) AS row_no, {MEASURE_LIST}"

LOAD_PANEL_RANGE = f"SELECT {_NEWEST_FIRST} FROM macro_panel WHERE obs_date BETWEEN '2024-10-01' AND '2025-09-30'"

RECENT_ROWS = f"SELECT {_NEWEST_FIRST} FROM macro_panel QUALIFY row_no <= 5"

EXPORT_DISPLAY_PANEL = f"SELECT series_id, obs_date, {MEASURE_LIST} FROM macro_panel"

INTERPOLATE_PANEL = interpolate_sql(EXPORT_DISPLAY_PANEL, MEASURES)
