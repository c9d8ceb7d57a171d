"""Column names and explicit schemas for every table that the library reads or stores."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TARGET = "usd_krw"
LABEL = "target_return"

# A model reads WINDOW_ROWS panel rows and predicts the target's return HORIZON_ROWS rows ahead.
WINDOW_ROWS = 60
HORIZON_ROWS = 7

PANEL_KEY = ("series_id", "obs_date")
RUN_KEY = ("series_id", "run_id")
AUDIT_COLUMNS = ("created_at", "updated_at")

# Measure columns of the daily panel, in schema order.
MEASURES = (
    "usd_krw",
    "wti_price",
    "sp500_index",
    "kospi_index",
    "kospi_volatility",
    "usd_jpy",
    "usd_cny",
    "eur_usd",
    "vix",
    "gold",
    "dxy",
    "us_rate",
    "kr_rate",
    "ird",
    "ust_spread",
)
DERIVED_MEASURES = ("kospi_volatility", "ird")
RATE_MEASURES = ("us_rate", "kr_rate", "ust_spread")
COLLECTED_MEASURES = tuple(name for name in MEASURES if name not in DERIVED_MEASURES)
MARKET_MEASURES = tuple(
    name for name in COLLECTED_MEASURES if name not in RATE_MEASURES
)

# Model features, in order: the measures, technical indicators of the target, and daily changes.
INDICATORS = ("ma7", "ma60", "macd", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower")
CHANGE_MEASURES = ("wti_price", "sp500_index", "kospi_index", "gold", "dxy")
CHANGES = tuple(f"{name}_chg" for name in CHANGE_MEASURES)
FEATURES = MEASURES + INDICATORS + CHANGES


def make_schema(**field_types: DataType) -> StructType:
    """Build a schema with one nullable field per keyword argument, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def extend_schema(schema: StructType, **field_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType(schema.fields + make_schema(**field_types).fields)


def double_fields(*names: str) -> dict[str, DataType]:
    """Return keyword arguments for :func:`make_schema` that declare each name as a double."""
    return dict.fromkeys(names, DoubleType())


INSTRUMENTS_SCHEMA = make_schema(
    instrument=StringType(),
    measure_name=StringType(),
    display_name=StringType(),
    kind=StringType(),
    frequency=StringType(),
)

QUOTES_SCHEMA = make_schema(
    quote_id=LongType(),
    series_id=LongType(),
    instrument=StringType(),
    obs_date=DateType(),
    close_price=DoubleType(),
    adj_close=DoubleType(),
    fetched_at=TimestampNTZType(),
)

READINGS_SCHEMA = make_schema(
    reading_id=LongType(),
    series_id=LongType(),
    instrument=StringType(),
    obs_date=DateType(),
    rate_value=DoubleType(),
    fetched_at=TimestampNTZType(),
)

MEASURES_SCHEMA = make_schema(
    series_id=LongType(), obs_date=DateType(), **double_fields(*MEASURES)
)
PANEL_SCHEMA = extend_schema(
    MEASURES_SCHEMA, created_at=TimestampNTZType(), updated_at=TimestampNTZType()
)
FEATURES_SCHEMA = extend_schema(
    PANEL_SCHEMA, **double_fields(*INDICATORS, LABEL, *CHANGES)
)

STAGING_SCHEMA = make_schema(
    batch_id=LongType(),
    series_id=LongType(),
    obs_date=DateType(),
    **double_fields(*MEASURES),
    staged_at=TimestampNTZType(),
)

_PREDICTION_KEY_SCHEMA = make_schema(
    run_id=LongType(), series_id=LongType(), base_date=DateType()
)
RETURN_PREDICTIONS_SCHEMA = extend_schema(
    _PREDICTION_KEY_SCHEMA, predicted_return=DoubleType()
)
SCALED_PREDICTIONS_SCHEMA = extend_schema(
    _PREDICTION_KEY_SCHEMA, scaled_output=DoubleType()
)

RUNS_SCHEMA = make_schema(
    run_id=LongType(),
    series_id=LongType(),
    trained_date=StringType(),
    model_type=StringType(),
    window_size=IntegerType(),
    forecast_days=IntegerType(),
    rmse=DoubleType(),
    r2_score=DoubleType(),
    predicted_rates=ArrayType(DoubleType()),
    actual_rates=ArrayType(DoubleType()),
    dates=ArrayType(StringType()),
    test_data_count=LongType(),
    train_data_count=LongType(),
    val_data_count=LongType(),
    features_used=ArrayType(StringType()),
    data_range=make_schema(start_date=StringType(), end_date=StringType()),
)

EPOCH_LOG_SCHEMA = make_schema(
    run_id=LongType(),
    series_id=LongType(),
    epoch_no=IntegerType(),
    loss=DoubleType(),
    val_loss=DoubleType(),
)

REQUESTS_SCHEMA = make_schema(
    request_id=LongType(),
    series_id=LongType(),
    requested_at=TimestampNTZType(),
    current_rate=StringType(),
    travel_date=StringType(),
)

FORECASTS_SCHEMA = make_schema(
    series_id=LongType(),
    steps_ahead=IntegerType(),
    base_date=DateType(),
    base_price=DoubleType(),
    predicted=DoubleType(),
)

TENSORS_SCHEMA = make_schema(
    tensor=StringType(), shape=ArrayType(IntegerType()), weights=ArrayType(DoubleType())
)

# Schemas of the supported landing zone tables, keyed by table name.
LANDING_SCHEMAS = {
    "instruments": INSTRUMENTS_SCHEMA,
    "market_quotes": QUOTES_SCHEMA,
    "rate_readings": READINGS_SCHEMA,
    "macro_panel": PANEL_SCHEMA,
    "panel_batches": STAGING_SCHEMA,
    "return_predictions": RETURN_PREDICTIONS_SCHEMA,
    "scaled_predictions": SCALED_PREDICTIONS_SCHEMA,
    "run_history": RUNS_SCHEMA,
    "epoch_log": EPOCH_LOG_SCHEMA,
    "advice_requests": REQUESTS_SCHEMA,
    "model_weights": TENSORS_SCHEMA,
}
