"""Tests for the streaming jobs, run batch by batch with and without replay of uncommitted batches."""

import os
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barmill.schemas import CORE_BAR, LEDGER, MINUTE_BARS, REPORT_REQUESTS
from barmill.settings import SourceSettings, TargetSettings
from barmill.sources.report_store import ReportStore
from barmill.sources.source_folder import SourceFolder
from barmill.streaming import latest_prices
from barmill.streaming.daily import DailyReportStream, SourceRollupStream
from barmill.streaming.event_time import (
    HourlyBarStream,
    MarketActivityStream,
    TradingSessionStream,
)
from barmill.streaming.first_sightings import DistinctBarStream, MoveAlertStream
from barmill.streaming.job import parquet_stream
from barmill.streaming.latest_prices import LatestPriceStream
from barmill.streaming.notices import ReportNoticeStream
from barmill.streaming.sightings import SeenRecordLog
from tests.builders import (
    FRIDAY,
    HEADER,
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    make_arrow_table,
    at,
    make_bar,
    make_dataframe,
    line,
    snapshot_mtimes,
    write_file,
)
from tests.compare import assert_same_rows


class StreamInputDirectory:
    """A streaming source directory that receives one Parquet file per test batch."""

    def __init__(self, spark, folder, schema=MINUTE_BARS):
        folder.mkdir()
        self._files = (folder / f"{index}.parquet" for index in count())
        self._schema = schema
        self.stream = parquet_stream(spark, str(folder), schema)

    def land(self, rows):
        pq.write_table(make_arrow_table(rows, self._schema), next(self._files))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


@pytest.fixture(params=["smooth", "replayed"])
def catch_up(request, folder):
    """Return a job runner. In replayed mode, it deletes new checkpoint commits and reruns the job."""

    def run_job(job, *streams):
        existing_commits = set(folder.glob("progress/*/commits/*"))
        job.catch_up(*streams)
        if request.param == "replayed":
            for commit in set(folder.glob("progress/*/commits/*")) - existing_commits:
                commit.unlink()
            job.catch_up(*streams)

    return run_job


@pytest.fixture
def feed(spark, tmp_path, catch_up):
    input_dir = StreamInputDirectory(spark, tmp_path / "inbox")

    def process_batches(job, *batches):
        for batch in batches:
            input_dir.land(batch)
            catch_up(job, input_dir.stream)
        return job.read()

    return process_batches


def test_each_source_file_is_processed_exactly_once(spark, tmp_path, folder, catch_up):
    source = SourceFolder(spark, SourceSettings(f"{tmp_path}/source"))
    job = SourceRollupStream(source, str(folder))
    write_file(tmp_path, f"source/{MONDAY}/_a.csv", HEADER, line("A", MONDAY, price=5))
    write_file(
        tmp_path, f"source/{MONDAY}/error.csv", "not a header", line("A", MONDAY)
    )
    write_file(tmp_path, f"source/archive/{MONDAY}/a.csv", HEADER, line("A", MONDAY))
    catch_up(job, source.listing_stream())
    late_lines = (
        ",".join(reversed(text.split(",")))
        for text in (HEADER, line("A", MONDAY, "08:00", 4))
    )
    write_file(tmp_path, f"source/{TUESDAY} 08:00.csv", *late_lines)
    catch_up(job, source.listing_stream())
    assert_same_rows(job.read(), [("A", MONDAY, 4.0, 5.0, 4.0, 5.0, 2, 2)])


def test_backlog_is_split_into_batches_and_resumes_after_failure(
    spark, tmp_path, folder, monkeypatch
):
    for hour in ("07", "08", "09"):
        write_file(
            tmp_path,
            f"source/{MONDAY}/{hour}.csv",
            HEADER,
            line("A", MONDAY, f"{hour}:00"),
        )
    source = SourceFolder(spark, SourceSettings(f"{tmp_path}/source"))
    job = SourceRollupStream(source, str(folder), max_files=2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "_merge", None)
        job.catch_up(source.listing_stream())
    job.catch_up(source.listing_stream())
    assert len(list(folder.glob("files/delivery=*"))) == 2
    assert job.read().first().bar_count == 3


def test_late_bar_rewrites_only_affected_date_partitions(spark, folder, feed):
    def snapshot_partitions():
        return {day: snapshot_mtimes(folder / f"daily/date={day}") for day in prices}

    job = DailyReportStream(spark, str(folder))
    prices = {THURSDAY: 0.004, FRIDAY: 0.008, MONDAY: 0.016, TUESDAY: 0.032}
    feed(job, [make_bar("A", day, price=price) for day, price in prices.items()])
    first_mtimes = snapshot_partitions()
    feed(job, [make_bar("A", MONDAY, "17:00", 9.0)])
    second_mtimes = snapshot_partitions()
    report_df = feed(job, [make_bar("A", FRIDAY, "08:00", 0.002)])

    assert [day for day in prices if first_mtimes[day] != second_mtimes[day]] == [
        MONDAY
    ]
    assert [
        day for day in prices if second_mtimes[day] != snapshot_partitions()[day]
    ] == [FRIDAY, MONDAY]
    assert [row.pct for row in sorted(report_df.collect())] == [
        None,
        -50.0,
        700.0,
        100.0,
    ]
    assert_same_rows(ReportStore(spark, TargetSettings(str(folder))).read(), report_df)


def test_deduplication_drops_late_duplicates_and_keeps_corrections(spark, folder, feed):
    original = make_bar("A", MONDAY)
    next_year = at(MONDAY, "20:00") + timedelta(days=365)
    bars_df = feed(
        DistinctBarStream(spark, str(folder)),
        [
            original | {"arrived_at": at(MONDAY, "21:00")},
            original,
            make_bar("A", MONDAY, mnemonic=None),
        ],
        [
            original | {"arrived_at": next_year},
            make_bar("A", MONDAY, price=11.0, arrived_at=next_year),
        ],
    )
    expected = [(10.0, original["arrived_at"]), (11.0, next_year)]
    assert_same_rows(bars_df.select("start_price", "arrived_at"), expected)


def test_future_dated_bar_does_not_close_windows_and_late_bars_are_quarantined(
    spark, folder, feed
):
    job = HourlyBarStream(spark, str(folder))
    future_date = MONDAY + timedelta(days=100)
    hourly_df = feed(
        job,
        [
            make_bar("A", MONDAY, "09:59:59", 3.0),
            make_bar("A", future_date, arrived_at=at(MONDAY, "20:00")),
        ],
        [make_bar("A", WEDNESDAY, arrived_at=at(WEDNESDAY, "09:00"))],
        [
            make_bar("A", MONDAY, price=2.0, arrived_at=at(WEDNESDAY, "09:00")),
            make_bar("LATE", MONDAY, arrived_at=at(WEDNESDAY, "09:00:00.000001")),
        ],
    )
    assert_same_rows(
        hourly_df.select("hour_start", "opening_price", "bar_count"),
        [
            (at(MONDAY, "09:00"), 2.0, 2),
            *((at(day, "09:00"), 10.0, 1) for day in (WEDNESDAY, future_date)),
        ],
    )
    assert [row.isin for row in job.late_bars().collect()] == ["LATE"]


@pytest.mark.parametrize(
    "stream", [HourlyBarStream, MarketActivityStream, DistinctBarStream]
)
def test_output_is_independent_of_batching_when_files_overlap_in_arrival_time(
    spark, tmp_path, stream
):
    input_dir = StreamInputDirectory(spark, tmp_path / "inbox")
    for index, isin in enumerate("ABA"):
        days = (MONDAY, MONDAY + timedelta(weeks=1))
        bars = [
            make_bar(isin, day, arrived_at=at(day, f"{20 - index}:00")) for day in days
        ]
        input_dir.land(
            [*bars, make_bar(isin, THURSDAY, arrived_at=at(MONDAY, "12:00"))]
        )
        os.utime(tmp_path / f"inbox/{index}.parquet", (0, 1e9 + index))
    single_batch_job, per_file_job = (
        stream(spark, f"{tmp_path}/{name}") for name in ("whole", "by-file")
    )
    single_batch_job.catch_up(input_dir.stream)
    per_file_job.catch_up(parquet_stream(spark, f"{tmp_path}/inbox", MINUTE_BARS, 1))
    assert_same_rows(per_file_job.read(), single_batch_job.read())
    if stream is HourlyBarStream:
        total_bar_count = sum(row.bar_count for row in per_file_job.read().collect())
        assert (total_bar_count, per_file_job.late_bars().count()) == (6, 3)


def test_seen_before_returns_only_stored_duplicates_of_late_bars(spark, folder):
    log = SeenRecordLog(spark, str(folder), MINUTE_BARS, "trade_date", CORE_BAR)
    log.append(
        make_dataframe(spark, [make_bar(f"S{index}", MONDAY) for index in range(5000)]),
        batch=0,
    )
    late_df = make_dataframe(
        spark, [make_bar("S1", MONDAY), make_bar("S999", MONDAY, price=11.0)]
    )
    assert [row.isin for row in log.seen_before(late_df, batch=1).collect()] == ["S1"]


def test_seen_before_does_not_return_entire_date_for_late_bar_in_large_batch(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("barmill.operators.skew.MAX_BROADCAST_BYTES", 320)
    log = SeenRecordLog(spark, str(folder), MINUTE_BARS, "trade_date", CORE_BAR)
    friday_bars, monday_bars = (
        [make_bar(f"S{index}", day) for index in range(50)] for day in (FRIDAY, MONDAY)
    )
    log.append(make_dataframe(spark, friday_bars + monday_bars[:5]), batch=0)
    seen_df = log.seen_before(
        make_dataframe(spark, [friday_bars[1], *monday_bars]), batch=1
    )
    expected = [
        (row["isin"], row["trade_date"]) for row in [friday_bars[1], *monday_bars[:5]]
    ]
    assert_same_rows(seen_df.select("isin", "trade_date"), expected)


def test_deduplication_keeps_earliest_arrival_across_batches(spark, folder, feed):
    early_bar, late_bar = (
        make_bar("A", MONDAY, arrived_at=at(MONDAY, time))
        for time in ("10:00", "11:00")
    )
    other_bar = make_bar("B", MONDAY)
    bars_df = feed(
        DistinctBarStream(spark, str(folder)),
        [late_bar, other_bar],
        [late_bar, early_bar, other_bar],
    )
    expected = [("A", early_bar["arrived_at"]), ("B", other_bar["arrived_at"])]
    assert_same_rows(bars_df.select("isin", "arrived_at"), expected)


def test_batch_writes_only_changed_prices(spark, folder, feed, monkeypatch):
    monkeypatch.setattr(latest_prices, "BATCHES_PER_FOLD", 2)
    job = LatestPriceStream(spark, str(folder))
    feed(job, [make_bar(f"S{index}", FRIDAY) for index in range(1000)])
    mtimes_before = snapshot_mtimes(folder)
    feed(job, [make_bar("S1", MONDAY, price=11.0)])
    written_files = [
        path
        for path, _ in snapshot_mtimes(folder).items() - mtimes_before.items()
        if "part-" in path
    ]
    assert [pq.read_metadata(folder / path).num_rows for path in written_files] == [1]
    prices = dict(
        feed(job, [make_bar("S2", MONDAY, price=12.0)])
        .select("isin", "last_price")
        .collect()
    )
    assert (len(prices), prices["S0"], prices["S1"], prices["S2"]) == (
        1000,
        10.0,
        11.0,
        12.0,
    )


def test_bar_is_counted_in_four_sliding_windows(spark, folder, feed):
    windows_df = feed(
        MarketActivityStream(spark, str(folder)),
        [make_bar("A", MONDAY, "09:14:59"), make_bar("A", MONDAY, traded_volume=0)],
        [make_bar("B", MONDAY, "09:15", traded_volume=2)],
    )
    turnover = {
        "08:15": 10.0,
        "08:30": 30.0,
        "08:45": 30.0,
        "09:00": 30.0,
        "09:15": 20.0,
    }
    expected = [
        ("unknown", at(MONDAY, start), value) for start, value in turnover.items()
    ]
    assert_same_rows(
        windows_df.select("currency", "window_start", "turnover"), expected
    )


def test_out_of_order_bar_merges_sessions_across_midnight(spark, folder, feed):
    job = TradingSessionStream(spark, str(folder))
    isolated_bars = [
        make_bar("A", MONDAY, "23:20"),
        make_bar("A", TUESDAY, "00:20"),
        make_bar("A", TUESDAY, "00:50:01"),
    ]
    assert feed(job, isolated_bars).count() == 3
    assert_same_rows(
        feed(job, [make_bar("A", MONDAY, "23:50")]),
        [
            ("A", at(MONDAY, "23:20"), at(TUESDAY, "00:20"), 3, 3),
            ("A", at(TUESDAY, "00:50:01"), at(TUESDAY, "00:50:01"), 1, 1),
        ],
    )


def test_latest_price_is_updated_by_correction_but_not_by_older_bar(
    spark, folder, feed
):
    late_arrival = at(TUESDAY, "08:00")
    prices_df = feed(
        LatestPriceStream(spark, str(folder)),
        [make_bar(isin, MONDAY) for isin in "ABC"],
        [
            make_bar("A", MONDAY, "09:00:00", 9.0, arrived_at=late_arrival),
            make_bar("B", FRIDAY, arrived_at=late_arrival),
        ],
    )
    event_time = at(MONDAY, "09:00")
    expected = [
        ("A", event_time, 9.0, "M", 2),
        ("B", event_time, 10.0, "M", 2),
        ("C", event_time, 10.0, "M", 1),
    ]
    assert_same_rows(prices_df, expected)


def test_alerts_once_per_day_on_earliest_arriving_bar(spark, tmp_path, folder, feed):
    opening_prices = [
        ("A", FRIDAY, 100.0),
        ("CALM", FRIDAY, 100.0),
        ("NEGATIVE", FRIDAY, -1.0),
    ]
    schema = {"isin": "string", "date": "date", "opening_price": "double"}
    pq.write_table(make_arrow_table(opening_prices, schema), tmp_path / "opens.parquet")
    job = MoveAlertStream(spark, str(folder), f"{tmp_path}/opens.parquet")
    alerts_df = feed(
        job,
        [
            make_bar("A", MONDAY, "11:00", 95.0, arrived_at=at(MONDAY, "12:00")),
            make_bar("A", MONDAY, "10:00", 120.0),
            *(
                make_bar(isin, MONDAY, price=104.9)
                for isin in ("CALM", "NEGATIVE", "NEW")
            ),
        ],
        [make_bar("A", MONDAY, "08:00", 50.0)],
    )
    assert_same_rows(
        alerts_df.select("isin", "bar_time", "move_pct"), [("A", "11:00", -5.0)]
    )
    with pytest.raises(StreamingQueryException, match="cut the batches by arrival"):
        feed(
            job, [make_bar("A", MONDAY, "10:59", 95.0, arrived_at=at(MONDAY, "12:00"))]
        )


@pytest.mark.parametrize("ahead", ["requests", "ledger"])
def test_notices_are_independent_of_stream_arrival_order(
    spark, tmp_path, folder, catch_up, ahead
):
    requests_dir = StreamInputDirectory(spark, tmp_path / "requests", REPORT_REQUESTS)
    ledger_dir = StreamInputDirectory(spark, tmp_path / "ledger", LEDGER)
    run_time = at(TUESDAY, "06:00")
    next_month = at(TUESDAY, "06:00") + timedelta(days=30)
    request_rows = [
        (1, at(MONDAY, "06:00"), None, "20210913"),
        (2, at(MONDAY, "05:59:59.999999"), 7, "20210913"),
        (3, at(TUESDAY, "05:59:58.5"), 7, None),
        (4, run_time, 7, None),
    ]
    batches_by_stream = {
        "requests": [
            (requests_dir, request_rows * 2),
            (requests_dir, [request_rows[-1], (5, next_month, 7, None)]),
        ],
        "ledger": [
            (ledger_dir, [(MONDAY, run_time)]),
            (ledger_dir, [(MONDAY, run_time), (FRIDAY, next_month)]),
        ],
    }
    job = ReportNoticeStream(spark, str(folder), default_date=MONDAY)
    for input_dir, rows in (
        batches_by_stream.pop(ahead) + batches_by_stream.popitem()[1]
    ):
        input_dir.land(rows)
        catch_up(job, requests_dir.stream, ledger_dir.stream)
    assert_same_rows(
        job.read(), [(1, run_time, None, MONDAY, 86_400), (3, run_time, 7, MONDAY, 1)]
    )
