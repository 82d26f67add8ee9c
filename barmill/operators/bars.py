"""Filter, deduplicate and normalize bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.clock import is_valid_time, second_of_day
from barmill.schemas import CORE_BAR, quoted
from barmill.settings import ALL_COLUMNS, InputColumns

BAR_KEY_COLUMNS = ("isin", "trade_date", "bar_time")

# Deduplication keeps the version of a bar that sorts highest by these columns.
_VERSION_ORDER = (
    "arrived_at",
    "traded_volume",
    "start_price",
    "end_price",
    "min_price",
    "max_price",
    "mnemonic",
)


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null or NaN in any core column present in the input."""
    core_columns = [name for name in bars.columns if name in CORE_BAR]
    # Unlike dropna, these predicates are pushed down to the file scan.
    not_null_filters = [f"{name} IS NOT NULL" for name in core_columns]
    not_nan_filters = [
        f"NOT isnan({name})" for name in core_columns if CORE_BAR[name] == "double"
    ]
    return bars.filter(" AND ".join(not_null_filters + not_nan_filters))


def filter_valid_time_bars(bars: DataFrame) -> DataFrame:
    """Keep complete bars with a valid time and add ``second``, the seconds since midnight."""
    time = F.col("bar_time")
    return (
        filter_complete_bars(bars)
        .filter(is_valid_time(time))
        .withColumn("second", second_of_day(time))
    )


def deduplicate_bars(bars: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the latest complete bar by arrival time for each security, date and time.

    ``tie_breakers`` are extra columns to keep. Remaining ties resolve to their highest value.
    """
    return (
        filter_complete_bars(bars)
        .groupBy(*BAR_KEY_COLUMNS)
        .agg(F.max(F.struct(*_VERSION_ORDER, *tie_breakers)).alias("winner"))
        .select(*BAR_KEY_COLUMNS, "winner.*")
    )


def normalize_bars(df: DataFrame, columns: InputColumns) -> DataFrame:
    """Rename source columns to the package's canonical names and drop incomplete rows."""
    renamed_columns = (
        F.col(quoted(source)).alias(target)
        for target, source in columns.input_names().items()
    )
    return (
        (df.dropna() if columns.selected == ALL_COLUMNS else df)
        .select(*renamed_columns)
        .dropna()
    )


def has_turnover() -> Column:
    """Return whether a bar's price and volume are both positive."""
    return (F.col("start_price") > 0) & (F.col("traded_volume") > 0)


def turnover() -> Column:
    """Return a bar's traded value (price times volume) in its own currency."""
    return F.col("start_price") * F.col("traded_volume")


def missing_columns() -> Column:
    """Return the comma-separated names of a bar's null or NaN core columns, or null if none."""
    missing_names = [
        F.when(
            F.isnull(name) | F.isnan(name) if sql_type == "double" else F.isnull(name),
            name,
        )
        for name, sql_type in CORE_BAR.items()
    ]
    return F.nullif(F.concat_ws(",", *missing_names), F.lit(""))
