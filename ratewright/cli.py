"""Run the library's jobs against a landing zone and a store."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ratewright.model import scoring
from ratewright.model.settings import Architecture, Schedule, Training
from ratewright.operators import advice, audits, browse, runs
from ratewright.operators.panel import HISTORY
from ratewright.operators.samples import GLOBAL_SCALED, WINDOW_SCALED
from ratewright.plans import collection, publishing
from ratewright.plans.backtest import Backtest, compare_spans
from ratewright.plans.cycle import run_cycle
from ratewright.plans.features import rebuild_features, upsert_and_refresh
from ratewright.plans.training import (
    SHARED_WEIGHTS,
    saved_models,
    train_per_series,
    train_shared,
)
from ratewright.queries.context import STORE_CONF_KEY
from ratewright.queries.index import all_queries
from ratewright.schemas import HORIZON_ROWS, PANEL_SCHEMA, WINDOW_ROWS
from ratewright.session import build_session
from ratewright.sources import exchange
from ratewright.sources.database import DatabaseTable, as_panel
from ratewright.sources.folders import Folder
from ratewright.sources.landing import READ_OPTIONS, Landing
from ratewright.sources.store import DEFAULT_BUCKETS, Store
from ratewright.sources.tables import ParquetTable
from ratewright.streaming import panel as panel_streams
from ratewright.streaming import quotes as quote_streams
from ratewright.streaming import serving as serving_streams

Option = tuple[str, dict[str, Any]]

DESIGNS = {design.name: design for design in (GLOBAL_SCALED, WINDOW_SCALED)}


@dataclass(frozen=True)
class Call:
    """Parsed arguments for one CLI invocation, and the resources built from them."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created lazily on first use."""
        return build_session()

    @property
    def landing(self) -> Landing:
        """The landing zone containing the input tables."""
        return Landing(self.spark, self.args.landing, self.args.format)

    @property
    def store(self) -> Store:
        """The store containing the persisted tables."""
        return Store.at(self.spark, self.args.store, self.args.buckets)

    def started_store(self) -> Store:
        """Return the store, initialising a missing panel or run history from the landing zone if available."""
        for name, table in (
            ("macro_panel", self.store.panel),
            ("run_history", self.store.runs),
        ):
            table.open(self.landing.read(name) if self.landing.has(name) else None)
        return self.store

    @property
    def training(self) -> Training:
        """The model training settings."""
        architecture = Architecture(*self.args.widths)
        schedule = Schedule(max_epochs=self.args.epochs)
        window_kwargs = {
            name: value
            for name, value in vars(self.args).items()
            if name in ("window_rows", "horizon_rows")
        }
        return Training(architecture, schedule, seed=self.args.seed, **window_kwargs)

    @property
    def features(self) -> ParquetTable:
        """The feature table for the requested horizon."""
        return self.store.features_for(self.args.horizon_rows)

    @property
    def rule(self) -> advice.AdviceRule:
        """The advice settings."""
        return advice.AdviceRule(self.args.threshold, self.args.dollars)


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Define a command-line option as a name and its ``add_argument`` keyword arguments."""
    return name, {"help": description, **kwargs}


def date_option(name: str, description: str, **kwargs: Any) -> Option:
    """Define an option that takes a yyyy-mm-dd date."""
    return option(name, description, type=date.fromisoformat, **kwargs)


LANDING_OPTIONS = (
    option("--landing", "folder of landed tables", required=True),
    option(
        "--format",
        "format of the landed files",
        choices=sorted(READ_OPTIONS),
        default="parquet",
    ),
)
STORE_OPTIONS = (
    option("--store", "folder of the kept tables", required=True),
    option(
        "--buckets",
        "partitions of the tables kept by series",
        type=int,
        default=DEFAULT_BUCKETS,
    ),
)
TODAY_OPTION = date_option(
    "--today",
    "the day to run for; today in UTC unless given",
    default=collection.utc_now().date(),
)
FROM_STORED_OPTION = option(
    "--from-stored",
    "continue from each series' last stored values",
    action="store_true",
)
HORIZON_OPTION = option(
    "--horizon-rows",
    "how many rows ahead the label looks",
    type=int,
    default=HORIZON_ROWS,
)
NETWORK_OPTIONS = (
    option(
        "--widths",
        "widths of both LSTMs and the dense layer",
        type=int,
        nargs=3,
        default=(),
    ),
    option(
        "--epochs",
        "the most epochs to train for",
        type=int,
        default=Schedule.max_epochs,
    ),
    option(
        "--seed",
        "seed of initial weights, shuffling and dropout",
        type=int,
        default=Training.seed,
    ),
)
MODEL_OPTIONS = (
    *NETWORK_OPTIONS,
    option(
        "--window-rows", "how many rows a network reads", type=int, default=WINDOW_ROWS
    ),
    HORIZON_OPTION,
)
DESIGN_OPTION = option(
    "--design",
    "how samples are scaled and labelled",
    choices=sorted(DESIGNS),
    default=GLOBAL_SCALED.name,
)
MODEL_NAME_OPTION = option(
    "name", "folder under the store's models/; training in it again resumes"
)
ADVICE_RULE_OPTIONS = (
    option(
        "--threshold",
        "the difference in won that matters",
        type=float,
        default=advice.AdviceRule.threshold,
    ),
    option(
        "--dollars",
        "the amount that savings are quoted for",
        type=float,
        default=advice.AdviceRule.dollars,
    ),
)
TARGET_OPTION = option("target", "folder to write; an earlier export in it is replaced")
BATCH_SIZE_OPTION = option(
    "--files-per-batch", "the most files in one micro-batch", type=int
)

COMMANDS: dict[str, tuple[Callable[[Call], object], tuple[Option, ...]]] = {}


def command(*options: Option) -> Callable:
    """Register a function as the subcommand of the same name. Its return value is printed."""

    def register(handler: Callable[[Call], object]) -> Callable[[Call], object]:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(
    *LANDING_OPTIONS,
    *STORE_OPTIONS,
    option("--database", "also register the tables in this catalog database"),
)
def init(call: Call) -> None:
    """Initialise a store from the landing zone's panel and run history, if present."""
    store = call.started_store()
    if call.args.database:
        for name, table in (
            ("panel", store.panel),
            ("features", store.features),
            ("runs", store.runs),
        ):
            table.register(call.args.database, name)


@command(
    *STORE_OPTIONS,
    TODAY_OPTION,
    option("url", "JDBC URL of the database"),
    option("table", "table with a date column, the measures and audit times"),
    option("--series-id", "the series that its rows become", type=int, required=True),
)
def import_series(call: Call) -> str:
    """Import a single-series table from a SQL database into the panel."""
    source = DatabaseTable(call.args.url, call.args.table)
    today = call.args.today
    source_df = source.read(call.spark, "date", today - HISTORY, today)
    return f"Added {call.store.panel.open().insert_missing(as_panel(source_df, call.args.series_id))} rows"


@command(*LANDING_OPTIONS, *STORE_OPTIONS, TODAY_OPTION)
def load(call: Call) -> DataFrame:
    """Build the panel from the last fifteen years of quotes and rates."""
    collection.load_history(call.landing.feed(), call.store, call.args.today)
    return browse.coverage(call.store.panel.read())


@command(*LANDING_OPTIONS, *STORE_OPTIONS, TODAY_OPTION, FROM_STORED_OPTION)
def update(call: Call) -> collection.UpdateReport:
    """Incrementally load the days since each series' last stored row."""
    feed = call.landing.feed()
    store = call.started_store()
    return collection.update_panel(
        feed, store, call.args.today, from_stored_values=call.args.from_stored
    )


@command(
    *LANDING_OPTIONS,
    *STORE_OPTIONS,
    date_option("start", "first day"),
    date_option("end", "the day after the last"),
)
def backfill(call: Call) -> DataFrame:
    """Backfill a date range to pick up late-arriving and revised observations."""
    store = call.started_store()
    collection.collect_range(
        call.landing.feed(), store, call.args.start, call.args.end, collection.utc_now()
    )
    return browse.coverage(store.panel.read())


@command(
    *LANDING_OPTIONS,
    *STORE_OPTIONS,
    TODAY_OPTION,
    date_option("first", "the day of the first missed cycle"),
)
def catch_up(call: Call) -> DataFrame:
    """Run the missed collection cycles in order."""
    added_df = collection.catch_up(
        call.landing.feed(), call.started_store(), call.args.first, call.args.today
    )
    return browse.coverage(added_df, "cycle_date").orderBy("cycle_date")


@command(
    *LANDING_OPTIONS,
    *STORE_OPTIONS,
    option("--refresh-features", "also refresh the features", action="store_true"),
)
def upsert(call: Call) -> collection.UpsertReport:
    """Upsert the staged batches into the panel."""
    job = upsert_and_refresh if call.args.refresh_features else collection.upsert_staged
    return job(call.landing.read("panel_batches"), call.started_store())


@command(
    *STORE_OPTIONS,
    HORIZON_OPTION,
    option("--source", "Parquet panel to read instead of the store's"),
    option("--target", "feature table to replace instead of the store's"),
)
def features(call: Call) -> str:
    """Rebuild the feature table from the panel."""
    panel_df = call.store.panel.open().read()
    target = call.features
    if call.args.source:
        panel_df = (
            call.spark.read.schema(PANEL_SCHEMA)
            .parquet(call.args.source)
            .select(*PANEL_SCHEMA.names)
        )
    if call.args.target:
        target = replace(target, folder=Folder(call.spark, call.args.target))
    return f"Wrote {rebuild_features(panel_df, target, call.args.horizon_rows)} rows"


@command(*STORE_OPTIONS, *MODEL_OPTIONS, DESIGN_OPTION, MODEL_NAME_OPTION)
def train(call: Call) -> DataFrame:
    """Train one forecaster per series on the stored features."""
    output = call.store.below("models", call.args.name)
    models_df = train_per_series(
        call.features, DESIGNS[call.args.design], output, call.training
    )
    return models_df.select(
        "series_id", "train_samples", "val_samples", "epochs", "best_epoch"
    )


@command(*STORE_OPTIONS, *MODEL_OPTIONS, MODEL_NAME_OPTION)
def train_one_for_all(call: Call) -> str:
    """Train a single forecaster on the stored features of all series."""
    output = call.store.below("models", call.args.name)
    samples_df = WINDOW_SCALED.samples(
        call.features.read(), call.args.window_rows, call.args.horizon_rows
    )
    train_shared(samples_df, output, call.training)
    return f"Saved {(output.root / 'weights').path}"


@command(
    *STORE_OPTIONS,
    TODAY_OPTION,
    *MODEL_OPTIONS,
    DESIGN_OPTION,
    option(
        "--at",
        "time that sets a day's back-tests apart",
        type=time.fromisoformat,
        default=collection.CYCLE_TIME,
    ),
)
def backtest(call: Call) -> DataFrame:
    """Train, evaluate and publish one run per series from the stored features."""
    trained_at = datetime.combine(call.args.today, call.args.at)
    job = Backtest(call.store, DESIGNS[call.args.design], trained_at, call.training)
    predictions_df = job.run(call.features)
    return predictions_df.select(
        "series_id", "run_id", "pairs", "rmse", "mae", "r2_score"
    ).distinct()


def _span(text: str) -> tuple[int, int]:
    window, horizon = map(int, text.split("x"))
    return window, horizon


@command(
    *STORE_OPTIONS,
    TODAY_OPTION,
    *NETWORK_OPTIONS,
    option("spans", "windows and horizons, such as 60x7 30x14", type=_span, nargs="+"),
)
def compare(call: Call) -> DataFrame:
    """Backtest every series across several windows and horizons, and select a window for each horizon."""
    trained_at = collection.cycle_moment(call.args.today)
    comparison_df = compare_spans(
        call.store.panel.read(), call.args.spans, call.store, trained_at, call.training
    )
    return comparison_df.select(
        "series_id",
        "window_size",
        "forecast_days",
        "rmse",
        "baseline_rmse",
        "is_chosen",
    )


@command(
    *LANDING_OPTIONS, *STORE_OPTIONS, TODAY_OPTION, FROM_STORED_OPTION, *MODEL_OPTIONS
)
def cycle(call: Call) -> DataFrame:
    """Ingest new data, rebuild the features, train and publish."""
    feed = call.landing.feed()
    store = call.started_store()
    return run_cycle(
        feed,
        store,
        call.args.today,
        call.training,
        from_stored_values=call.args.from_stored,
    )


@command(*LANDING_OPTIONS, *STORE_OPTIONS, TODAY_OPTION)
def publish(call: Call) -> str:
    """Evaluate the predictions in the landing zone and publish their runs."""
    predictions_df = call.landing.read("return_predictions")
    store = call.started_store()
    trained_at = collection.cycle_moment(call.args.today)
    return f"Published {publishing.publish_predictions(predictions_df, store.panel.read(), store, trained_at)} runs"


@command(*STORE_OPTIONS, option("weights", "Parquet table of a saved network"))
def forecast(call: Call) -> DataFrame:
    """Forecast each series' next prices with one saved network."""
    weights_df = call.spark.read.schema(SHARED_WEIGHTS).parquet(call.args.weights)
    network, (window, horizon) = (
        scoring.load_network(weights_df),
        weights_df.select("window_size", "forecast_days").first(),
    )
    forecasts_df = scoring.forecast(
        call.store.panel.read(), network, window or WINDOW_ROWS, horizon or HORIZON_ROWS
    )
    return publishing.publish_forecasts(forecasts_df, call.store)


@command(
    *STORE_OPTIONS,
    option(
        "models",
        "folder in the store that train or backtest wrote, such as models/weekly",
    ),
)
def forecast_each(call: Call) -> DataFrame:
    """Forecast each series' next prices with its own saved model and scaler."""
    models_table = saved_models(call.store.below(call.args.models))
    if not models_table.partitions():
        raise FileNotFoundError(f"No models are saved in {models_table.folder.path}")
    forecasts_df = scoring.forecast_per_series(
        call.store.panel.read(), models_table.read()
    )
    return publishing.publish_forecasts(forecasts_df, call.store).drop(
        "scaled_features"
    )


@command(*STORE_OPTIONS)
def audit(call: Call) -> str:
    """Audit the published run documents and measure their forecast accuracy."""
    runs_df = call.store.runs.read()
    output = call.store.below("audit")
    accuracy_df = audits.compute_published_forecast_errors(
        runs_df, call.store.panel.read()
    )
    output.save_all(
        {"documents": audits.audit_documents(runs_df), "forecast_accuracy": accuracy_df}
    )
    return f"Saved {output.root.path}"


@command(
    *LANDING_OPTIONS,
    *STORE_OPTIONS,
    *ADVICE_RULE_OPTIONS,
    option("--live", "use stored forecasts instead of runs", action="store_true"),
)
def advise(call: Call) -> DataFrame:
    """Process the advice requests in the landing zone."""
    if call.args.live:
        outlooks_df = advice.forecast_outlooks(publishing.stored_forecasts(call.store))
    else:
        outlooks_df = advice.published_outlooks(call.store.runs.read())
    responses_df = publishing.answer_requests(
        call.landing.read("advice_requests"), outlooks_df, call.store, call.rule
    )
    return advice.format_advice_messages(responses_df, call.rule)


@command(*STORE_OPTIONS, TODAY_OPTION)
def dashboard(call: Call) -> DataFrame:
    """Write a dashboard snapshot to the store's dashboard/ directory."""
    snapshot_df = runs.build_dashboard(
        runs.require_runs(call.store.runs.read()), call.args.today
    )
    return (
        (call.store.root / "dashboard")
        .save(snapshot_df)
        .select("series_id", "rmse_text", "r2_text", "default_rate")
    )


@command(*STORE_OPTIONS)
def summary(call: Call) -> DataFrame:
    """Summarise each series of the panel."""
    return browse.summarise(call.store.panel.read()).orderBy("series_id")


@command(
    *STORE_OPTIONS,
    date_option("--start", "first day"),
    date_option("--end", "last day"),
    option("--limit", "rows per series; 0 for all", type=int, default=5),
    option("--oldest-first", "begin with the oldest rows", action="store_true"),
)
def show(call: Call) -> DataFrame:
    """List rows of the panel."""
    panel_df = collection.read_panel(call.store, call.args.start, call.args.end)
    listing_df = browse.listing(
        panel_df, call.args.limit, newest_first=not call.args.oldest_first
    )
    browse.coverage(listing_df).show()
    return listing_df.orderBy("series_id", "row_no")


@command(*LANDING_OPTIONS, *STORE_OPTIONS, TARGET_OPTION)
def export_panel(call: Call) -> None:
    """Export the panel as CSV using display names."""
    target = Folder(call.spark, call.args.target)
    exchange.write_display_panel(
        call.store.panel.read(), call.landing.catalogue(), target
    )


@command(*STORE_OPTIONS, TARGET_OPTION)
def export_runs(call: Call) -> None:
    """Export the run history as JSON lines."""
    exchange.write_run_documents(
        call.store.runs.read(), Folder(call.spark, call.args.target)
    )


@command(
    *STORE_OPTIONS,
    option("url", "JDBC URL of the database"),
    option("table", "table to replace"),
)
def export_features(call: Call) -> None:
    """Overwrite a table in a SQL database with the stored features."""
    DatabaseTable(call.args.url, call.args.table).replace(call.store.features.read())


def _read_landing_stream(call: Call, table_name: str) -> DataFrame:
    return call.landing.stream(table_name, call.args.files_per_batch)


@command(*LANDING_OPTIONS, *STORE_OPTIONS, TODAY_OPTION, BATCH_SIZE_OPTION)
def stream_feed(call: Call) -> DataFrame:
    """Update the panel and features from newly landed quotes and rates."""
    panel_streams.refresh_from_feed(
        call.landing.feed_stream(call.args.files_per_batch), call.store, call.args.today
    )
    return browse.coverage(call.store.panel.read())


@command(*LANDING_OPTIONS, *STORE_OPTIONS, BATCH_SIZE_OPTION)
def stream_panel(call: Call) -> DataFrame:
    """Ingest newly landed panel rows and refresh their features."""
    panel_streams.refresh_from_panel_rows(
        _read_landing_stream(call, "macro_panel"), call.store
    )
    return browse.coverage(call.store.features.read())


@command(*LANDING_OPTIONS, *STORE_OPTIONS, BATCH_SIZE_OPTION)
def stream_staged(call: Call) -> DataFrame:
    """Apply newly landed staged rows to a versioned copy of the panel."""
    staged_df = _read_landing_stream(call, "panel_batches")
    return browse.coverage(
        panel_streams.apply_staged_rows(staged_df, call.store.panel.read(), call.store)
    )


QUOTE_JOBS = {
    "closes": quote_streams.track_closes,
    "indicators": quote_streams.track_indicators,
    "coverage": quote_streams.track_coverage,
}


@command(
    *LANDING_OPTIONS,
    *STORE_OPTIONS,
    BATCH_SIZE_OPTION,
    option("table", "what to keep current", choices=sorted(QUOTE_JOBS)),
)
def stream_quotes(call: Call) -> DataFrame:
    """Update daily closes, live indicators or feed coverage from newly landed quotes."""
    return QUOTE_JOBS[call.args.table](
        _read_landing_stream(call, "market_quotes"),
        call.landing.catalogue(),
        call.store,
    )


@command(*LANDING_OPTIONS, *STORE_OPTIONS, BATCH_SIZE_OPTION)
def stream_runs(call: Call) -> DataFrame:
    """Update each series' latest run from newly landed run documents."""
    return serving_streams.track_latest_runs(
        _read_landing_stream(call, "run_history"), call.store
    )


@command(*LANDING_OPTIONS, *STORE_OPTIONS, BATCH_SIZE_OPTION, *ADVICE_RULE_OPTIONS)
def stream_advice(call: Call) -> DataFrame:
    """Process each newly landed advice request once."""
    requests_df = _read_landing_stream(call, "advice_requests")
    return serving_streams.process_advice_requests(
        requests_df, call.store.runs.read(), call.store, call.rule
    )


@command(*LANDING_OPTIONS, *STORE_OPTIONS, BATCH_SIZE_OPTION)
def stream_errors(call: Call) -> DataFrame:
    """Update each run's error metrics from newly landed predictions."""
    return serving_streams.track_forecast_metrics(
        _read_landing_stream(call, "return_predictions"),
        call.store.panel.read(),
        call.store,
    )


@command()
def queries(_: Call) -> str:
    """List the built-in queries and their descriptions."""
    return "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )


@command(
    option("name", "the query", choices=sorted(all_queries()), metavar="name"),
    LANDING_OPTIONS[0],
    option("--keep-in", "new folder for the tables of a query that runs a job"),
)
def query(call: Call) -> DataFrame:
    """Run a built-in query on Parquet tables in the landing zone."""
    if call.args.keep_in:
        call.spark.conf.set(STORE_CONF_KEY, call.args.keep_in)
    return all_queries()[call.args.name](call.spark, call.args.landing)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print its report, or the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    result = args.run(Call(args))
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
