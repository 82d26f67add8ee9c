"""Tests for bar table compaction, using files of a few rows to simulate large ones."""

import math
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from barmill.errors import CompactionError
from barmill.jobs import compaction
from barmill.jobs.compaction import CompactableBarTable
from tests.builders import FRIDAY, MONDAY, make_bar, make_dataframe, snapshot_mtimes
from tests.compare import assert_same_rows

ISINS = [None, "", "A", "a", "指数", *"HOT " * 3, *["HOT"] * 30]


@pytest.fixture
def table(spark, tmp_path):
    """Table with several overlapping files for Monday, two for the null date and a compact Friday."""
    for isin_batch in (ISINS[::2], ISINS[1::2]):
        bars = [make_bar(isin, MONDAY, price=math.nan) for isin in isin_batch]
        bars.append(make_bar("A", MONDAY) | {"trade_date": None})
        make_dataframe(spark, bars).coalesce(2).write.parquet(
            str(tmp_path), "append", "trade_date"
        )
    make_dataframe(spark, [make_bar("A", FRIDAY)]).write.parquet(
        str(tmp_path), "append", "trade_date"
    )
    return CompactableBarTable(spark, str(tmp_path), min_file_rows=4)


def assert_compact(root):
    files = root.glob(f"trade_date={MONDAY}/part-*")
    file_keys = [pq.read_table(file)["isin"].to_pylist() for file in files]
    file_keys = sorted(
        [(isin is not None, isin) for isin in keys] for keys in file_keys
    )
    assert (
        len(file_keys) <= math.ceil(len(ISINS) / 4) and max(map(len, file_keys)) <= 16
    )
    assert all(keys == sorted(keys) for keys in file_keys) and all(
        a[-1] <= b[0] for a, b in pairwise(file_keys)
    )


def test_compaction_skips_compact_partitions_and_is_idempotent(table, tmp_path):
    rows = table.read().collect()
    friday_mtimes = snapshot_mtimes(tmp_path / f"trade_date={FRIDAY}")
    assert table.compact() == 2
    assert_compact(tmp_path)
    compacted_mtimes = snapshot_mtimes(tmp_path)
    assert table.compact() == 0 and snapshot_mtimes(tmp_path) == compacted_mtimes
    assert snapshot_mtimes(tmp_path / f"trade_date={FRIDAY}") == friday_mtimes
    numbered_df = table.read_with_file_numbers()
    assert_same_rows(numbered_df.drop("file_number"), rows)
    assert {row.file_number for row in numbered_df.collect()} == set(range(1, 7))


def test_compaction_recovers_from_interrupted_publish(table, tmp_path, monkeypatch):
    rows = table.read().collect()

    def delete_old_files_and_fail(staged):
        for file in tmp_path.glob(f"trade_date={MONDAY}/part-*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_publish", delete_old_files_and_fail)
        table.compact()
    assert table.compact() == 0
    assert_compact(tmp_path)
    assert_same_rows(table.read(), rows)


def test_row_count_mismatch_preserves_original_files(table, tmp_path, monkeypatch):
    before = snapshot_mtimes(tmp_path)
    original_fn = compaction.with_running_totals
    monkeypatch.setattr(
        compaction, "with_running_totals", lambda *args: original_fn(*args).limit(5)
    )
    with pytest.raises(CompactionError):
        table.compact()
    assert snapshot_mtimes(tmp_path) == before


def test_only_securities_spanning_file_boundaries_are_ranked(
    spark, tmp_path, monkeypatch
):
    for _ in range(2):
        bars = [make_bar(isin, MONDAY) for isin in [None, *"ABCDEFGHI"] * 10]
        make_dataframe(spark, bars).coalesce(1).write.parquet(
            str(tmp_path), "append", "trade_date"
        )
    input_counts = []
    original_fn = compaction.with_running_totals

    def running_totals_spy(df, *args):
        input_counts.append(df.count())
        return original_fn(df, *args)

    monkeypatch.setattr(compaction, "with_running_totals", running_totals_spy)
    table = CompactableBarTable(spark, str(tmp_path), min_file_rows=55)
    assert table.compact() == 1
    assert max(input_counts) == 20
    first_file = ([None, *"ABCD"], 1)
    second_file = ("FGHI", 2)
    unsplit_counts = [
        (isin, number, 20)
        for isins, number in (first_file, second_file)
        for isin in isins
    ]
    counts = table.read_with_file_numbers().groupBy("isin", "file_number").count()
    assert_same_rows(counts, [*unsplit_counts, ("E", 1, 10), ("E", 2, 10)])
