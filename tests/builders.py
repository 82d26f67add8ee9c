"""Test data builders. All securities and prices in the tests are synthetic."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import MINUTE_BARS, Schema, arrow_schema, ddl

HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"

THURSDAY, FRIDAY, SATURDAY, SUNDAY, MONDAY, TUESDAY, WEDNESDAY = (
    date(2021, 9, day) for day in range(9, 16)
)


def at(day: date, time: str) -> datetime:
    return datetime.fromisoformat(f"{day} {time}")


def make_bar(
    isin: str, day: date, time: str = "09:00", price: float = 10.0, **overrides: object
) -> dict:
    """Build a complete bar, by default with equal OHLC prices, volume 1 and arrival at 20:00."""
    prices = dict.fromkeys(
        ["start_price", "end_price", "min_price", "max_price"], price
    )
    identifiers = {"isin": isin, "mnemonic": "M", "trade_date": day, "bar_time": time}
    return {
        **identifiers,
        **prices,
        "traded_volume": 1,
        "arrived_at": at(day, "20:00"),
        **overrides,
    }


def line(
    isin: str, day: date, time: str = "09:00", price: object = 10, volume: object = 1
) -> str:
    """Build a CSV record matching ``HEADER``."""
    return f"{isin},M,{day},{time},{price},{price},{price},{price},{volume}"


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: Schema) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: Schema = MINUTE_BARS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), ddl(schema))


def write_file(
    root: Path, relative_path: str, *lines: str, encoding: str = "utf-8"
) -> Path:
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode(encoding))
    return path


def snapshot_mtimes(root: Path) -> dict[str, int]:
    """Map each non-hidden file under ``root`` to its mtime, so tests can assert it is unchanged."""
    files = (path for path in root.rglob("*") if path.is_file())
    mtimes = {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}
    return {
        path: mtime
        for path, mtime in mtimes.items()
        if not re.search(r"(^|/)[_.]", path)
    }
