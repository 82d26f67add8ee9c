"""Test sketch-based estimates and sampling against exact counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barmill.operators import quality, sketches
from barmill.plans import estimates
from barmill.plans.quality import DISTINCT_BARS_SQL
from barmill.sources.tables import minute_bars
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Bars with more securities than any sketch can hold, a few near the heavy-hitter threshold."""
    folder = tmp_path_factory.mktemp("crowded")
    spark.range(0, 300_000, 1, 5).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 127 = 0 THEN 'ABOVE'
            WHEN id % 173 = 0 THEN 'BELOW' ELSE concat('S', id % 90001) END AS isin""",
        "'M' AS mnemonic",
        "date_add(DATE '2021-09-01', int(id % 4) * 3) AS trade_date",
        "'09:00' AS bar_time",
        *(f"1D AS {name}_price" for name in ("start", "end", "min", "max")),
        "xxhash64(id) % 1000000 AS traded_volume",
    ).write.parquet(f"{folder}/minute_bars.parquet")
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_active_security_counts_are_within_five_percent(spark, data_dir):
    expected = sorted(fetch_sql_rows(estimates.EXACT_ACTIVE_SECURITIES_SQL, data_dir))
    actual = sorted(estimates.approx_active_securities(spark, data_dir).collect())
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for estimate, exact in zip(actual, expected):
        assert estimate[1:] == pytest.approx(exact[1:], rel=0.05)


def test_active_security_counts_ignore_duplicates_and_row_order(spark, crowded_dir):
    bars = minute_bars(spark, crowded_dir)
    shuffled = bars.union(bars).repartition(3).sortWithinPartitions(F.desc("isin"))
    results = (
        sketches.active_securities(sketches.security_sketches(df))
        for df in (bars, shuffled)
    )
    assert_same_rows(*results)


def test_volume_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    volumes = dict(fetch_sql_rows(estimates.SORTED_VOLUMES_SQL, data_dir))
    actual = estimates.approx_volume_quantiles(spark, data_dir).collect()
    assert {row.isin: row.bars for row in actual} == {
        k: len(v) for k, v in volumes.items()
    }
    for row in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = max(math.floor((quantile - 0.005) * row.bars), 1)
            assert (
                value
                in volumes[row.isin][
                    min_rank - 1 : math.ceil((quantile + 0.005) * row.bars)
                ]
            )


def test_busiest_securities_include_all_heavy_hitters_with_bounded_error(
    spark, data_dir
):
    counts = Counter(fetch_sql_rows(estimates.BAR_OWNERS_SQL, data_dir))
    totals = Counter(day for day, _ in counts.elements())
    actual = estimates.approx_busiest_securities(spark, data_dir).collect()
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for day, isin, estimate, day_bars in actual:
        assert day_bars == totals[day] and counts[day, isin] >= 0.004 * day_bars
        assert abs(estimate - counts[day, isin]) <= 0.001 * day_bars


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_audit_sample_is_distinct_uniform_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    distinct_rows = set(fetch_sql_rows(DISTINCT_BARS_SQL, data_dir))
    isin_counts = Counter(row[0] for row in distinct_rows)
    bars = minute_bars(spark, data_dir)
    sample = quality.audit_sample(bars).collect()

    assert len(set(sample)) == len(sample)
    assert all(
        row[:-1] in distinct_rows and row.population == isin_counts[row.isin]
        for row in sample
    )
    assert Counter(row.isin for row in sample) == {
        isin: min(n, 20) for isin, n in isin_counts.items()
    }
    for month, observed in Counter(row.trade_date.month for row in sample).items():
        expected = sum(
            min(1, 20 / isin_counts[row[0]])
            for row in distinct_rows
            if row[2].month == month
        )
        assert abs(observed - expected) <= 5 + 4 * math.sqrt(expected)
    assert_same_rows(quality.audit_sample(bars.repartition(5)), sample)
