"""Column lists, types and fixed vocabularies of the trading data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a signal-log row, in file order.
SIGNAL_COLUMNS = (
    "schema_version", "ts_gmt", "symbol", "tf", "bar_time",
    "open1", "high1", "low1", "close1",
    "ema_fast_1", "ema_slow_1", "macd_main1", "macd_sig1", "atr1", "spread_points",
    "bias_long", "bias_short", "sig_long", "sig_short",
    "skip_reason", "would_trade", "signal_id",
)

SIGNAL_TYPES = {
    "schema_version": T.ShortType(), "ts_gmt": T.TimestampType(), "symbol": T.StringType(),
    "tf": T.StringType(), "bar_time": T.LongType(),
    "open1": T.DoubleType(), "high1": T.DoubleType(), "low1": T.DoubleType(), "close1": T.DoubleType(),
    "ema_fast_1": T.DoubleType(), "ema_slow_1": T.DoubleType(), "macd_main1": T.DoubleType(),
    "macd_sig1": T.DoubleType(), "atr1": T.DoubleType(), "spread_points": T.DoubleType(),
    "bias_long": T.BooleanType(), "bias_short": T.BooleanType(), "sig_long": T.BooleanType(),
    "sig_short": T.BooleanType(), "skip_reason": T.StringType(), "would_trade": T.BooleanType(),
    "signal_id": T.StringType(),
}

# Merged signals are listed key first.
SIGNAL_OUTPUT_COLUMNS = ("signal_id",) + tuple(c for c in SIGNAL_COLUMNS if c != "signal_id")

# Execution-log columns: the older file format (v1) and the current one (v2, adds entry_price).
EXECUTION_COLUMNS_V1 = (
    "schema_version", "ts_gmt", "signal_id", "symbol", "tf", "side", "volume",
    "sl", "tp", "retcode", "deal_ticket", "deal_time_gmt",
)
EXECUTION_COLUMNS_V2 = (
    "schema_version", "ts_gmt", "signal_id", "symbol", "tf", "side", "volume",
    "entry_price", "sl", "tp", "retcode", "deal_ticket", "deal_time_gmt",
)
EXECUTION_TYPES = {
    "schema_version": T.ShortType(), "ts_gmt": T.TimestampType(), "signal_id": T.StringType(),
    "symbol": T.StringType(), "tf": T.StringType(), "side": T.StringType(), "volume": T.DoubleType(),
    "entry_price": T.DoubleType(), "sl": T.DoubleType(), "tp": T.DoubleType(), "retcode": T.IntegerType(),
    "deal_ticket": T.LongType(), "deal_time_gmt": T.TimestampType(),
}
EXECUTION_OUTPUT_COLUMNS = ("deal_ticket",) + tuple(c for c in EXECUTION_COLUMNS_V2 if c != "deal_ticket")

# Load order of parsed log rows: earlier loads, then file name, then position in the file.
LOAD_ORDER = ("load_id", "source_file", "source_pos")

INSTRUMENT_COLUMNS = (
    "symbol", "point", "digits", "volume_min", "volume_max", "volume_step",
    "stops_level", "contract_size", "quote_to_account",
)

# Columns a labelled dataset adds after the signal columns.
DATASET_EXTRA_COLUMNS = (
    "y_has_fill", "fill_entry_price", "fill_side", "fill_sl", "fill_tp", "forward_close_1",
    "initial_r_price", "plus_1r_price", "minus_1r_price", "y_proxy_1bar_close_ge_plus_1r",
)
DATASET_COLUMNS = SIGNAL_OUTPUT_COLUMNS + DATASET_EXTRA_COLUMNS

# Dataset columns that may be NULL by design.
DATASET_OPTIONAL_COLUMNS = (
    "fill_entry_price", "fill_side", "fill_sl", "fill_tp", "forward_close_1",
    "initial_r_price", "plus_1r_price", "minus_1r_price", "y_proxy_1bar_close_ge_plus_1r",
)

# Model features: numeric, flags, categorical, in vector order.
NUMERIC_FEATURES = (
    "bar_time", "open1", "high1", "low1", "close1", "ema_fast_1", "ema_slow_1",
    "macd_main1", "macd_sig1", "atr1", "spread_points",
)
FLAG_FEATURES = ("bias_long", "bias_short", "sig_long", "sig_short")
CATEGORICAL_FEATURES = ("symbol", "tf")
PAYLOAD_KEYS = NUMERIC_FEATURES + FLAG_FEATURES + CATEGORICAL_FEATURES

# Timeframe names and their length in seconds.
TIMEFRAME_SECONDS = {
    "PERIOD_M1": 60, "PERIOD_M5": 300, "PERIOD_M15": 900, "PERIOD_M30": 1800,
    "PERIOD_H1": 3600, "PERIOD_H4": 14400, "PERIOD_D1": 86400,
}

# Text values read as boolean true in logs and payloads (after trim and lower-case).
TRUE_TEXTS = ("true", "1", "t", "yes")


def timeframe_seconds(tf: str) -> int:
    try:
        return TIMEFRAME_SECONDS[tf]
    except KeyError:
        raise ValueError(f"unknown timeframe {tf!r}; expected one of {sorted(TIMEFRAME_SECONDS)}") from None


def require_columns(df, columns, what: str = "input") -> None:
    """Fail before planning when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
