"""Synthetic test data for a small landing zone with many edge cases."""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from random import Random

import numpy as np
from ratewright.queries.context import HISTORY_START, TODAY
from ratewright.schemas import (
    COLLECTED_MEASURES,
    MARKET_MEASURES,
    MEASURES,
    RATE_MEASURES,
)
from tests.builders import Record, make_panel_row

NOT_FINITE = (None, math.nan, math.inf, -math.inf)

# Series IDs, named after the scenario each one covers.
POLLED, LACKS_GOLD, UNSTORED, CURRENT, RETIRED, NO_NEW_MONTH = range(1, 7)
ONLY_RATES = 99
ONLY_UNLISTED = 100
FLAT = 2**62
NO_FEED = -8


def code(measure: str) -> str:
    """Return the feed's instrument code for a measure."""
    return f"^{measure.upper()}"


INSTRUMENTS = [
    {
        "instrument": code(measure),
        "measure_name": measure,
        "display_name": measure.upper().replace("_", "/"),
        "kind": "rate" if measure in RATE_MEASURES else "market",
        "frequency": "daily",
    }
    for measure in COLLECTED_MEASURES
]


def _shuffle_with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 100
    return rng.sample(rows, len(rows))


def _days_before(end_date: date, num_days: int) -> list[date]:
    return [end_date - timedelta(offset) for offset in reversed(range(num_days))]


def _maybe_corrupt(
    rng: Random, value: float, probability: float = 0.15
) -> float | None:
    return (
        rng.choice((*NOT_FINITE, 0.0, -value)) if rng.random() < probability else value
    )


def _random_fetched_at(rng: Random, obs_date: date) -> datetime:
    return datetime.combine(
        obs_date + timedelta(rng.choice((0, 0, 1, 4, 12))),
        rng.choice((time(3), time.max)),
    )


def _generate_quotes(rng: Random) -> list[Record]:
    days = [
        HISTORY_START - timedelta(1),
        HISTORY_START,
        *_days_before(TODAY + timedelta(1), 75),
    ]
    instrument_codes = [
        *map(code, MARKET_MEASURES),
        code("usd_krw").lower(),
        f"{code('vix')} ",
        code("us_rate"),
    ]
    quote_keys = [
        (series_id, instrument, obs_date)
        for series_id in (POLLED, LACKS_GOLD, UNSTORED, CURRENT, RETIRED, NO_NEW_MONTH)
        for obs_date in days
        for instrument in instrument_codes
        for _ in range(rng.choice((0, 1, 1, 2)))
        if (series_id, instrument) != (LACKS_GOLD, code("gold"))
        and obs_date.weekday() != 5
    ]
    quote_keys += [
        (POLLED, code("usd_krw"), rng.choice((days[-9], rng.choice(days))))
        for _ in range(2500)
    ]
    return [
        {
            "quote_id": quote_id,
            "series_id": series_id,
            "instrument": instrument,
            "obs_date": obs_date,
            "close_price": _maybe_corrupt(rng, round(rng.gauss(1300, 20), 2)),
            "adj_close": 1.0,
            "fetched_at": _random_fetched_at(rng, obs_date),
        }
        for quote_id, (series_id, instrument, obs_date) in enumerate(
            rng.sample(quote_keys, len(quote_keys)), start=-50
        )
    ]


def _generate_readings(rng: Random) -> list[Record]:
    months = [
        HISTORY_START - timedelta(9),
        date(2025, 9, 1),
        date(2025, 10, 1),
        date(2025, 11, 1),
    ]
    dates_by_instrument = {
        code("us_rate"): months,
        code("kr_rate"): months[2:],
        code("ust_spread"): _days_before(TODAY + timedelta(1), 60),
        code("gold"): months,
    }
    reading_keys = [
        (series_id, instrument, obs_date)
        for series_id in (
            POLLED,
            LACKS_GOLD,
            UNSTORED,
            CURRENT,
            RETIRED,
            NO_NEW_MONTH,
            ONLY_RATES,
        )
        for instrument, days in dates_by_instrument.items()
        for obs_date in days * 2
        if (series_id, obs_date) != (NO_NEW_MONTH, months[-1])
        and (series_id, instrument) != (ONLY_RATES, code("kr_rate"))
    ]
    return [
        {
            "reading_id": reading_id,
            "series_id": series_id,
            "instrument": instrument,
            "obs_date": obs_date,
            "rate_value": _maybe_corrupt(rng, round(rng.uniform(0, 5), 2)),
            "fetched_at": _random_fetched_at(rng, obs_date),
        }
        for reading_id, (series_id, instrument, obs_date) in enumerate(
            [*reading_keys, (ONLY_UNLISTED, "unlisted", TODAY)]
        )
    ]


def _generate_panel(rng: Random) -> list[Record]:
    ends_and_lengths = {
        POLLED: (date(2025, 9, 20), 1100),
        LACKS_GOLD: (date(2025, 10, 12), 150),
        CURRENT: (TODAY - timedelta(1), 13),
        RETIRED: (HISTORY_START - timedelta(30), 1),
        NO_NEW_MONTH: (date(2025, 10, 20), 90),
        FLAT: (TODAY, 230),
        NO_FEED: (date(2025, 10, 30), 170),
    }
    rows = []
    for series_id, (end_date, num_days) in ends_and_lengths.items():
        price = 1300.0
        for index, obs_date in enumerate(_days_before(end_date, num_days)):
            if not (series_id == FLAT and 100 <= index < 130):
                price = round(price + rng.gauss(0, 5), 2)
            covariates = {
                name: None if rng.random() < 0.2 else round(rng.uniform(1, 9), 2)
                for name in MEASURES[1:]
            }
            covariates |= {FLAT: {"us_rate": 2.5}, NO_NEW_MONTH: {"vix": None}}.get(
                series_id, {}
            )
            covariates |= (
                {"wti_price": rng.choice((0.0, -3.0))} if index % 83 == 80 else {}
            )
            if index == num_days - 1 or rng.random() > 0.03:
                target = 0.0 if index == 1050 else price
                rows.append(
                    make_panel_row(
                        series_id,
                        obs_date,
                        target,
                        **covariates,
                        updated_at=_random_fetched_at(rng, obs_date),
                    )
                )
    return rows


def _generate_staged_rows(rng: Random, panel: list[Record]) -> list[Record]:
    base_rows = rng.sample(panel, 40) + [
        make_panel_row(series_id, obs_date)
        for series_id in (POLLED, UNSTORED)
        for obs_date in _days_before(TODAY, 9)
    ]
    overrides = (
        {},
        {},
        {"vix": None},
        {"gold": 7.0},
        {"usd_krw": None},
        {"usd_krw": 1234.5},
    )
    return [
        {
            **base_row,
            **rng.choice(overrides),
            "batch_id": batch_id,
            "staged_at": datetime(2025, 11, 20, rng.randrange(4)),
        }
        for index, base_row in enumerate(base_rows)
        for batch_id in range(400 if index == 0 else rng.randint(1, 5))
    ]


def _generate_predictions(
    rng: Random, panel: list[Record], output_col: str
) -> list[Record]:
    flat_days = [row["obs_date"] for row in panel if row["series_id"] == FLAT][104:112]
    runs = [
        (FLAT, flat_days, 0.0),
        (FLAT, flat_days, 0.01),
        (UNSTORED, _days_before(TODAY, 20), None),
    ]
    runs += [
        (series_id, _days_before(TODAY, 120), None)
        for series_id in (POLLED, LACKS_GOLD, CURRENT, FLAT, NO_FEED)
    ]
    runs += [
        (
            POLLED,
            _days_before(date(2024, 6, 1) + timedelta(run_index), 1 + run_index % 4),
            None,
        )
        for run_index in range(200)
    ]
    return [
        {
            "run_id": run_id,
            "series_id": series_id,
            "base_date": base_date,
            output_col: (
                _random_output(rng) if constant_output is None else constant_output
            ),
        }
        for run_id, (series_id, days, constant_output) in enumerate(runs, start=395)
        for base_date in days
    ]


def _random_output(rng: Random) -> float | None:
    return (
        rng.choice(NOT_FINITE)
        if rng.random() < 0.1
        else rng.gauss(0, rng.choice((0.01, 0.01, 1)))
    )


def _runs(rng: Random) -> list[Record]:
    def generate_rates() -> list[float | None] | None:
        length = rng.choice((0, 1, 6, 7, 8, 61, 70))
        rates = [
            _maybe_corrupt(rng, 1300 + rng.randrange(-16, 16) / 8, 0.03)
            for _ in range(length)
        ]
        return None if rng.random() < 0.1 else rates

    def generate_trained_date() -> str | None:
        trained_at = datetime(
            2025, 10, rng.randint(1, 28), 3, microsecond=rng.choice((0, 120000))
        )
        edge_cases = (
            None,
            "",
            "2025-02-30T03:00:00",
            "2025-1-5",
            trained_at.isoformat(timespec="microseconds"),
        )
        return rng.choice(edge_cases) if rng.random() < 0.3 else trained_at.isoformat()

    return [
        {
            "run_id": run_id,
            "series_id": rng.choice(
                (POLLED, rng.choice((FLAT, NO_FEED, CURRENT)), rng.randrange(2, 60))
            ),
            "trained_date": generate_trained_date(),
            "model_type": rng.choice(
                (None, "", " ", 'quoted "시험"\n\\ 📈', "Bi-LSTM")
            ),
            "window_size": 60,
            "forecast_days": 7,
            "rmse": _maybe_corrupt(
                rng, rng.choice((12345.625, 0.004, 1e12, rng.uniform(0, 30)))
            ),
            "r2_score": _maybe_corrupt(
                rng, rng.choice((0.03125, 1e-7, rng.uniform(-2, 1)))
            ),
            "predicted_rates": generate_rates(),
            "actual_rates": generate_rates(),
            "dates": rng.choice(
                (
                    None,
                    [],
                    [None, ""],
                    [day.isoformat() for day in _days_before(TODAY, 65)],
                )
            ),
            "test_data_count": 7,
            "train_data_count": 70,
            "val_data_count": rng.choice((None, 0, 18)),
            "features_used": rng.choice((None, [], ["usd_krw"])),
            "data_range": rng.choice(
                (None, {}, {"start_date": "2020-01-01", "end_date": None})
            ),
        }
        for run_id in rng.sample(range(400), 400)
    ]


def _generate_epoch_log(rng: Random) -> list[Record]:
    rows = []
    for run_id in range(40):
        # Improvements near the learning-rate decay threshold make the decay and early-stopping patience counters diverge.
        improvement = rng.choice((0.0, 0.00001, 0.00004, 0.01))
        val_loss = 1.0
        for epoch_no in range(rng.choice((1, 15, 16, 100))):
            val_loss -= improvement * rng.uniform(-0.6, 1.5)
            logged_val_loss = (
                rng.choice(NOT_FINITE)
                if run_id == 0 or rng.random() < 0.1
                else val_loss
            )
            if rng.random() > 0.05:
                loss = _maybe_corrupt(rng, rng.random())
                rows.append(
                    {
                        "run_id": run_id,
                        "series_id": run_id % 3,
                        "epoch_no": epoch_no,
                        "loss": loss,
                        "val_loss": logged_val_loss,
                    }
                )
    return rows


def _generate_requests(rng: Random) -> list[Record]:
    # Synthetic form input, deliberately malformed.
    edge_case_rates = (
        None,
        "",
        "  ",
        "0",
        "-0.0",
        "-5",
        ".5",
        "5.",
        "+5",
        "1e3",
        "1e999",
        "1e-999",
    )
    edge_case_rates += (
        "1300\n",
        "\t1300",
        " 1300 ",
        "1,300",
        "1300d",
        "NaN",
        "Infinity",
        "１３００",
        "9" * 5000 + "x",
    )
    edge_case_dates = (
        None,
        "",
        " ",
        "2025-02-29",
        "2024-02-29",
        "0000-01-01",
        "2025-1-5",
    )
    edge_case_dates += (" 2025-12-01 ", "2025-12-01\n", "２０２５-12-01")
    valid_rates = [str(1298 + eighths / 8) for eighths in range(-24, 24)]
    return [
        {
            "request_id": request_id,
            "series_id": rng.choice(
                (POLLED, rng.choice((FLAT, NO_FEED, CURRENT)), rng.randrange(2, 70))
            ),
            "requested_at": datetime(
                2025, 10, rng.randint(1, 31), 3, microsecond=rng.choice((0, 120000))
            ),
            "current_rate": rng.choice(
                edge_case_rates if rng.random() < 0.25 else valid_rates
            ),
            "travel_date": (
                rng.choice(edge_case_dates) if rng.random() < 0.2 else "2025-12-01"
            ),
        }
        for request_id in range(900)
    ]
