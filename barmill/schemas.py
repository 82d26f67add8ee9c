"""Schemas of the tables that the package reads and writes.

A schema is a plain mapping from column name to Spark SQL type, in column order, so it can be
extended or projected with ordinary dictionary operations and needs no active SparkSession.
"""

from collections.abc import Mapping

import pyarrow as pa

Schema = Mapping[str, str]

# A bar is complete when none of these nine columns is null or NaN.
CORE_BAR = {
    "isin": "string",
    "mnemonic": "string",
    "trade_date": "date",
    "bar_time": "string",
    "start_price": "double",
    "end_price": "double",
    "min_price": "double",
    "max_price": "double",
    "traded_volume": "bigint",
}

SECURITY_DAY_KEYS = ("isin", "trade_date")

BAR_WITH_METADATA = {
    **CORE_BAR,
    "security_desc": "string",
    "security_type": "string",
    "currency": "string",
}

MINUTE_BARS = {**BAR_WITH_METADATA, "arrived_at": "timestamp_ntz"}

DELIVERED_BAR = {**CORE_BAR, "arrived_at": "timestamp_ntz"}

# Maps each bar column to its header name in the exchange's CSV files.
FEED_HEADERS = {
    "isin": "ISIN",
    "mnemonic": "Mnemonic",
    "trade_date": "Date",
    "bar_time": "Time",
    "start_price": "StartPrice",
    "end_price": "EndPrice",
    "min_price": "MinPrice",
    "max_price": "MaxPrice",
    "traded_volume": "TradedVolume",
    "security_desc": "SecurityDesc",
    "security_type": "SecurityType",
    "currency": "Currency",
}

OHLCV = {
    "opening_price": "double",
    "closing_price": "double",
    "min_price": "double",
    "max_price": "double",
    "traded_volume": "bigint",
}

DAILY_ROLLUP = {
    "isin": "string",
    "date": "date",
    **OHLCV,
    "bar_count": "bigint",
    "first_time": "string",
    "last_time": "string",
}

REPORT = {"isin": "string", "date": "date", **OHLCV, "pct": "double"}

LEDGER = {"date": "date", "processing_time": "timestamp_ntz"}

MARKET_HOLIDAYS = {
    "holiday_date": "date",
    "holiday_name": "string",
    "closed_from": "bigint",
}

OBJECT_LISTING = {
    "object_key": "string",
    "size_bytes": "bigint",
    "last_modified": "timestamp_ntz",
}

REPORT_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "caller_id": "bigint",
    "date_text": "string",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert the schema to an Arrow schema for record batches that tasks return to Spark."""
    return pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
