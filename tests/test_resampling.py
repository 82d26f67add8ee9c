"""Tests for bar resampling, using a low rows-per-task target to simulate large inputs."""

from pyspark.sql import functions as F

from barmill.operators import skew
from barmill.operators.intraday import resample
from tests.builders import MONDAY, at, make_bar, make_dataframe
from tests.compare import assert_same_rows


def test_partition_size_stays_bounded_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    bars = make_dataframe(spark, [make_bar(f"S{i}", MONDAY) for i in range(4000)])
    partition_sizes = dict(
        resample(bars).groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 3 * 4000 and max(partition_sizes) <= 3 * 150


def test_non_divisible_widths_do_not_split_buckets(spark):
    prices = {"00:09": 1.0, "00:13": 2.0, "01:09": 3.0, "01:10": 4.0}
    bars = make_dataframe(
        spark, [make_bar("A", MONDAY, time, price) for time, price in prices.items()]
    )
    expected = [(7, "00:07", 1.0, 2.0), (7, "01:03", 3.0, 3.0), (7, "01:10", 4.0, 4.0)]
    expected += [(10, f"{time[:4]}0", price, price) for time, price in prices.items()]
    columns = "width_minutes", "bucket_start", "opening_price", "closing_price"
    assert_same_rows(
        resample(bars, (7, 10)).select(*columns),
        [
            (width, at(MONDAY, start), *open_close)
            for width, start, *open_close in expected
        ],
    )
