"""Advise travellers whether to exchange money now or wait."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    format_string,
    isnull,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from ratewright.functions.arrays import rate_outlook
from ratewright.functions.text import (
    format_decimal,
    is_blank,
    iso_microseconds,
    parse_date,
    parse_number,
)
from ratewright.operators.fills import expand_to_calendar
from ratewright.operators.joins import join_as_of, join_per_series
from ratewright.operators.runs import default_rate, horizon_rates, get_latest_runs
from ratewright.operators.timeline import SERIES_DAILY_WINDOW
from ratewright.schemas import PANEL_KEY, RUN_KEY, TARGET

WAIT = "wait"
NOW = "now"
NEUTRAL = "neutral"
REJECTED = "rejected"

REQUEST_KEY = ("request_id", "series_id")
ANSWER_COLUMNS = (
    "advice",
    "reason",
    "min_rate",
    "max_rate",
    "avg_rate",
    "amount",
    "day_number",
    "best_date",
)

# Format arguments, in order: min_rate, max_rate, avg_rate, amount, best_date, dollars, day_number.
_MESSAGE_TEMPLATES = {
    WAIT: "Wait: the rate should fall to %1$s on day %7$s (%5$s), saving %4$s won per %6$s dollars.",
    NOW: "Exchange now: the rate should average %3$s, and waiting costs %4$s won per %6$s dollars.",
    NEUTRAL: "Exchange whenever it suits you: the rate should stay from %1$s to %2$s.",
    "bad_rate": "Enter the current rate as a number other than zero.",
    "bad_date": "Enter the travel date as yyyy-mm-dd.",
    "no_forecast": "No forecast is available yet.",
}


@dataclass(frozen=True)
class AdviceRule:
    """Advice settings: differences up to ``threshold`` won per dollar are neutral; savings are per ``dollars``."""

    threshold: float = 1.0
    dollars: float = 100.0


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace the user-entered fields with ``parsed_rate`` and ``parsed_date``, null where parsing fails."""
    return requests.select(
        *REQUEST_KEY,
        "requested_at",
        parse_number(trim("current_rate")).alias("parsed_rate"),
        parse_date(trim("travel_date")).alias("parsed_date"),
    )


def published_outlooks(run_history: DataFrame) -> DataFrame:
    """Return each series' ``outlook`` from its latest run, or null if it is invalid (no fallback to older runs)."""
    return get_latest_runs(run_history, horizon_rates()).select("series_id", _outlook())


def forecast_outlooks(forecasts: DataFrame) -> DataFrame:
    """Compute each series' ``outlook`` from its ``predicted`` prices, ordered by ``steps_ahead``."""
    steps = sort_array(collect_list(struct("steps_ahead", "predicted")))
    return (
        forecasts.groupBy("series_id")
        .agg(steps["predicted"].alias("horizon_rates"))
        .select("series_id", _outlook())
    )


def validate_requests(requests: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Parse and deduplicate requests, then add the series' ``outlook`` and the rejection ``reason``, if any."""
    deduplicated = parse_requests(requests).dropDuplicates(["request_id"])
    return _with_rejection_reason(
        join_per_series(deduplicated, outlooks, spread_by="request_id")
    )


def validate_at_request_time(requests: DataFrame, run_history: DataFrame) -> DataFrame:
    """Like :func:`validate_requests`, but use the latest run as of each request and add its ``run_id``."""
    parsed = parse_requests(requests).withColumn(
        "_time", iso_microseconds(col("requested_at"))
    )
    runs = run_history.select(
        *RUN_KEY, col("trained_date").alias("_time"), horizon_rates()
    )
    joined = join_as_of(
        parsed,
        runs.select(*RUN_KEY, "_time", _outlook()),
        "_time",
        "request_id",
        "run_id",
    )
    return _with_rejection_reason(joined.drop("_time"))


def with_advice(validated: DataFrame, rule: AdviceRule = AdviceRule()) -> DataFrame:
    """Add ``ANSWER_COLUMNS`` by comparing each request's rate with the minimum forecast rate.

    The advice is to wait if the minimum is lower by more than the threshold, and to exchange now if it
    is higher by more than the threshold. ``amount`` is the expected saving from following the advice,
    and ``best_date`` is the date to wait for.
    """
    is_valid = isnull("reason")
    advice = col("advice")
    rate_diff = col("parsed_rate") - col("outlook.min_rate")
    decision = (
        when(~is_valid, REJECTED)
        .when(rate_diff > rule.threshold, WAIT)
        .when(rate_diff < -rule.threshold, NOW)
    )
    day_number = when(advice == WAIT, col("outlook.day_number"))
    return validated.withColumn("advice", decision.otherwise(NEUTRAL)).withColumns(
        {
            **{
                name: when(is_valid, col("outlook")[name])
                for name in ("min_rate", "max_rate", "avg_rate")
            },
            "amount": when(advice.isin(WAIT, NOW), F.abs(rate_diff) * rule.dollars),
            "day_number": day_number,
            "best_date": date_add(col("requested_at").cast("date"), day_number - 1),
        }
    )


def answer_requests(
    requests: DataFrame, outlooks: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Return one answer per request, including rejected requests."""
    return with_advice(validate_requests(requests, outlooks), rule).select(
        *REQUEST_KEY, *ANSWER_COLUMNS
    )


def format_advice_messages(
    answers: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Format the output of :func:`answer_requests` as user-facing messages."""
    formatted_numbers = [
        format_decimal(col(name), 2)
        for name in ("min_rate", "max_rate", "avg_rate", "amount")
    ]
    args = [
        *formatted_numbers,
        col("best_date").cast("string"),
        lit(f"{rule.dollars:.15g}"),
        "day_number",
    ]
    template_key = coalesce("reason", "advice")
    cases = (
        when(template_key == key, format_string(text, *args))
        for key, text in _MESSAGE_TEMPLATES.items()
    )
    return answers.select(*REQUEST_KEY, "advice", coalesce(*cases).alias("message"))


def with_defaults(
    requests: DataFrame, run_history: DataFrame, days_to_trip: int = 7
) -> DataFrame:
    """Default a blank rate to the first forecast rate, and a blank date to ``days_to_trip`` days after the request."""
    defaults = get_latest_runs(run_history, horizon_rates()).select(
        "series_id", default_rate()
    )
    rate = col("current_rate")
    travel_date = col("travel_date")
    default_date = date_add(col("requested_at").cast("date"), days_to_trip).cast(
        "string"
    )
    return join_per_series(
        requests.distinct(), defaults, spread_by="request_id"
    ).select(
        *REQUEST_KEY,
        when(is_blank(rate), col("default_rate")).otherwise(rate).alias("current_rate"),
        when(is_blank(travel_date), default_date)
        .otherwise(travel_date)
        .alias("travel_date"),
        is_blank(rate).alias("rate_blank"),
        is_blank(travel_date).alias("date_blank"),
    )


def evaluate_advice(
    advised: DataFrame, panel: DataFrame, rule: AdviceRule = AdviceRule()
) -> DataFrame:
    """Count how often waiting saved money, and sum the expected and realised savings, per series.

    Advice is settled once the panel covers its ``best_date``. Rates are forward-filled over missing
    dates, such as weekends.
    """
    daily_rates = expand_to_calendar(
        panel.select(*PANEL_KEY, TARGET), SERIES_DAILY_WINDOW
    )
    realised_rate = col(TARGET)
    request_rate = col("parsed_rate")

    def sum_settled(amount: Column) -> Column:
        return F.sum(when(realised_rate.isNotNull(), amount).otherwise(0.0))

    return (
        advised.filter(col("advice") == WAIT)
        .join(
            daily_rates.withColumnRenamed("obs_date", "best_date"),
            ["series_id", "best_date"],
            "left",
        )
        .groupBy("series_id")
        .agg(
            count("*").alias("waits"),
            count(realised_rate).alias("settled"),
            count_if(realised_rate < request_rate).alias("paid_off"),
            sum_settled(col("amount")).alias("expected_saving"),
            sum_settled((request_rate - realised_rate) * rule.dollars).alias(
                "realised_saving"
            ),
        )
    )


def _outlook() -> Column:
    return rate_outlook(col("horizon_rates")).alias("outlook")


def _with_rejection_reason(requests: DataFrame) -> DataFrame:
    reason = (
        when(coalesce("parsed_rate", lit(0.0)) == 0, "bad_rate")
        .when(isnull("parsed_date"), "bad_date")
        .when(isnull("outlook"), "no_forecast")
    )
    return requests.withColumn("reason", reason)
