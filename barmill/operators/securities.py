"""Security master data derived from bars: ticker and name history, and ISIN lineage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.isin import is_valid_isin, tidy_isin
from barmill.operators.graph import with_connected_component
from barmill.operators.reports import report_from_rollups
from barmill.operators.rollup import partial_rollups
from barmill.operators.skew import with_group_aggregates
from barmill.session import materialize

# Allowed ratio of a successor ISIN's first opening price to its predecessor's last closing price.
_SUCCESSOR_RATIO_BOUNDS = (0.5, 2.0)


def security_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each security's ticker and name; ``valid_to`` is exclusive.

    Each day uses its most frequent (ticker, name) pair, with ties broken by the smallest pair.
    """
    label = F.col("label")
    by_frequency = F.struct(
        -F.col("count"), F.struct("mnemonic", "security_desc").alias("label")
    )
    history_window = Window.partitionBy("isin").orderBy("trade_date")
    return (
        bars.select("isin", "trade_date", "mnemonic", "security_desc")
        .dropna()
        .groupBy("isin", "trade_date", "mnemonic", "security_desc")
        .count()
        .groupBy("isin", "trade_date")
        .agg(F.min(by_frequency)["label"].alias("label"))
        .withColumn("is_new", ~label.eqNullSafe(F.lag(label).over(history_window)))
        .filter("is_new")
        .select(
            "isin",
            F.row_number().over(history_window).alias("version"),
            "label.*",
            F.col("trade_date").alias("valid_from"),
            F.lead("trade_date").over(history_window).alias("valid_to"),
        )
    )


def security_lineage(bars: DataFrame) -> DataFrame:
    """Assign each ISIN to a lineage: a connected component of ISINs linked by shared tickers.

    ``lineage_id`` is the component's smallest ISIN. ``current_isin`` is the most recently traded,
    with ties broken by highest row count, then by smallest ISIN.
    """
    tickers = materialize(
        bars.dropna(subset=["isin", "trade_date"])
        .groupBy("isin", "mnemonic")
        .agg(F.max("trade_date").alias("last_date"), F.count("*").alias("bars"))
    )
    # Linking a ticker's ISINs to the smallest of them connects them all with one edge each.
    edges = with_group_aggregates(
        tickers.filter(F.col("mnemonic") != ""),
        ["mnemonic"],
        "isin",
        holder=(F.min, F.col("isin")),
    ).select("isin", "holder")
    recency = F.struct(-F.unix_date(F.max("last_date")), -F.sum("bars"), "isin")
    securities = tickers.groupBy("isin").agg(recency.alias("recency"))
    return with_group_aggregates(
        with_connected_component(securities, "isin", edges, "lineage_id"),
        ["lineage_id"],
        "isin",
        lineage_size=(F.sum, F.lit(1)),
        current=(F.min, F.col("recency")),
    ).select(
        "isin",
        "lineage_id",
        "lineage_size",
        F.col("current.isin").alias("current_isin"),
    )


def lineage_report(bars: DataFrame) -> DataFrame:
    """Build the daily report with each security's bars remapped to its current ISIN.

    Returns stay continuous across ISIN changes, and bars with a mistyped ISIN are merged into the
    correct security-day. A shared ticker alone does not merge securities that trade concurrently.
    """
    rollups = materialize(partial_rollups(bars, ["isin", "mnemonic", "trade_date"]))
    rollups = materialize(
        _remap_isins(rollups, _find_isin_corrections(rollups), ["isin", "mnemonic"])
    )
    return report_from_rollups(
        _remap_isins(rollups, _find_successors(rollups), ["isin"])
    )


def _remap_isins(
    rollups: DataFrame, isin_mapping: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = rollups.join(materialize(isin_mapping), join_keys, "left")
    return joined.withColumn("isin", F.coalesce("new_isin", "isin")).drop("new_isin")


def _find_isin_corrections(rollups: DataFrame) -> DataFrame:
    """Match ISINs to a valid ISIN with the same ticker, ignoring case, padding and check digit."""
    prefix = F.substring(tidy_isin(F.col("isin")), 1, 11).alias("stem")
    isin_tickers = rollups.select("isin", "mnemonic").distinct().select("*", prefix)
    # Each 11-character prefix has only one valid check digit.
    valid = isin_tickers.filter(is_valid_isin(F.col("isin"))).withColumnRenamed(
        "isin", "new_isin"
    )
    return isin_tickers.join(valid, ["stem", "mnemonic"]).drop("stem")


def _find_successors(rollups: DataFrame) -> DataFrame:
    """Map each ISIN to the latest ISIN in its chain of successors.

    A successor is the next ISIN to start trading under the same ticker after its predecessor's last
    day, and must open near the predecessor's last price.
    """

    def build_event(time_col: str, price_col: str, is_start: bool) -> Column:
        return F.struct(
            "trade_date",
            F.col(time_col).alias("time"),
            F.col(price_col).alias("price"),
            "mnemonic",
            F.lit(is_start).alias("starts"),
        )

    trading_periods = rollups.groupBy("isin").agg(
        F.min(build_event("first_time", "opening_price", True)).alias("first"),
        F.max(build_event("last_time", "closing_price", False)).alias("last"),
    )
    ticker_window = Window.partitionBy("mnemonic").orderBy(
        "trade_date", F.desc("starts"), "isin"
    )
    ratio = F.try_divide("price", "before.price")
    edges = (
        trading_periods.select("isin", F.inline(F.array("first", "last")))
        .filter(F.col("mnemonic") != "")
        .withColumn(
            "before", F.lag(F.struct("isin", "price", "starts")).over(ticker_window)
        )
        .filter(
            F.col("starts")
            & ~F.col("before.starts")
            & ratio.between(*_SUCCESSOR_RATIO_BOUNDS)
        )
        .select("isin", F.col("before.isin").alias("predecessor"))
    )
    chains = with_connected_component(trading_periods, "isin", edges, "chain")
    latest_isin_agg = (F.max, F.struct("last.trade_date", "isin"))
    chains = with_group_aggregates(chains, ["chain"], "isin", newest=latest_isin_agg)
    return chains.select("isin", F.col("newest.isin").alias("new_isin"))
