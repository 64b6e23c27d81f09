"""Tests that streaming jobs match batch results across multiple deliveries, restarts and crashes."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    to_multiset,
    day,
    read_file_tree,
    make_df,
    run_sql,
    sql_of,
    get_file_stats,
    write_table,
)
from watchbook.plans import streams, streams_sql
from watchbook.sources.lake import CsvLake, ParquetLake
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.streaming import base
from watchbook.streaming.answers import LookupAnswers
from watchbook.streaming.clients import ClientStatus, DelistingMatch
from watchbook.streaming.files import FileIngest, LakeGaps
from watchbook.streaming.monitors import OverdueWatches, RequestVolume, RuleMonitor
from watchbook.streaming.register import DailyRegister

NUM_DELIVERIES = 3
FIRST, LAST = day("11-14"), day("11-14", 78)


def crash_after(method):
    def wrapper(*args, **kwargs):
        method(*args, **kwargs)
        raise RuntimeError("power cut")

    return wrapper


@pytest.fixture
def deliver(spark, odd, tmp_path, monkeypatch):
    """Provide a runner that writes input tables in three batches and returns the final job.

    The job is restarted for each batch. The second batch crashes twice before it succeeds:
    once after its first write and once after its last.
    """

    def run_deliveries(make_job, *table_names, in_order=False):
        def recreate_job():
            input_streams = [
                Tables(spark, tmp_path / "inbox").stream(name) for name in table_names
            ]
            return make_job(*input_streams, folder=tmp_path / "job")

        for batch_id in range(NUM_DELIVERIES):
            for name in table_names:
                rows = (
                    sorted(odd[name], key=lambda row: row[-1])
                    if in_order
                    else odd[name]
                )
                start, end = (
                    len(rows) * n // NUM_DELIVERIES for n in (batch_id, batch_id + 1)
                )
                batch_rows = (
                    rows[start:end] if in_order else rows[batch_id::NUM_DELIVERIES]
                )
                write_table(
                    tmp_path / f"inbox/{name}.parquet/{batch_id}.parquet",
                    name,
                    batch_rows,
                )
            job = recreate_job()
            for target_cls, method_name in [
                (StoredTable, "_write"),
                (type(job), "_process"),
            ] * (batch_id == 1):
                with monkeypatch.context() as patch:
                    patch.setattr(
                        target_cls,
                        method_name,
                        crash_after(getattr(target_cls, method_name)),
                    )
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        recreate_job().drain()
            job.drain()
        return job

    return run_deliveries


@pytest.fixture
def expected(odd_dir):
    return lambda sql: to_multiset(run_sql(sql, odd_dir))


def test_client_status(deliver, expected):
    job = deliver(ClientStatus, "inscription", "radiation")
    assert to_multiset(job.clients.read()) == expected(streams_sql.STREAM_CLIENT_STATUS)


def test_delisting_match(deliver, expected):
    job = deliver(DelistingMatch, "inscription", "radiation", in_order=True)
    assert to_multiset(job.confirmed.read()) == expected(
        streams_sql.STREAM_DELISTING_MATCH
    )


def test_overdue_watches(deliver, expected):
    job = deliver(OverdueWatches, "inscription", in_order=True)
    assert to_multiset(job.alerts.read()) == expected(
        streams_sql.STREAM_OVERDUE_WATCHES
    )


def test_rule_monitor(deliver, expected):
    job = deliver(RuleMonitor, "consultation")
    expected_counts = expected(streams_sql.STREAM_RULE_MONITOR)
    assert to_multiset(job.counts.read()) == expected_counts
    assert job.alerts.read().count() == sum(row[-1] for row in expected_counts)


def test_request_volume(deliver, expected):
    job = deliver(RequestVolume, "lookup_requests")
    assert to_multiset(job.hours.read()) == expected(streams_sql.STREAM_REQUEST_VOLUME)


def test_file_ingest(deliver, expected):
    job = deliver(FileIngest, "lake_files")
    expected_totals = expected(streams_sql.STREAM_FILE_INGEST)
    assert to_multiset(job.totals.read()) == expected_totals
    assert job.store.quarantine().count() == sum(row[3] for row in expected_totals)
    assert job.store.rows().count() == sum(row[4] for row in expected_totals)


def test_lake_gaps(deliver, expected):
    job = deliver(LakeGaps, "lake_files")
    assert to_multiset(job.open_gaps()) == expected(streams_sql.STREAM_LAKE_GAPS)


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd, tmp_path, expected):
    for batch_id in range(3):
        path = tmp_path / f"consultation.parquet/{batch_id}.parquet"
        write_table(path, "consultation", odd["consultation"][batch_id::3])
    job = RuleMonitor(
        Tables(spark, tmp_path).stream("consultation", 1), tmp_path / "job"
    )
    job.drain()
    assert job.counts.last_number() == 2
    assert to_multiset(job.counts.read()) == expected(streams_sql.STREAM_RULE_MONITOR)


def test_lookup_answers(spark, odd_dir, deliver, expected):
    def make_job(*input_streams, folder):
        return LookupAnswers(
            *input_streams, Tables(spark, odd_dir)["inscription"], folder, grace_days=0
        )

    job = deliver(make_job, "lookup_requests", "admissions", in_order=True)
    expected_answers = expected(streams_sql.STREAM_LOOKUP_ANSWERS)
    assert job.answers().count() > 0.9 * expected_answers.total()
    job.flush()
    job.flush()
    assert to_multiset(job.answers()) == expected_answers


def test_daily_register(spark, odd_dir, tmp_path, deliver, expected):
    lake = ParquetLake(spark, tmp_path / "lake")
    history_df = Tables(spark, odd_dir)["inscription"]

    def make_job(*input_streams, folder):
        return DailyRegister(
            *input_streams, history_df, lake, folder, FIRST, LAST, grace_days=0
        )

    job = deliver(make_job, "admissions", "lookup_requests", in_order=True)
    assert to_multiset(job.rows()) == expected(streams_sql.STREAM_DAILY_REGISTER)
    assert to_multiset(job.rows()) == to_multiset(lake.read_stacked())
    stats_before = get_file_stats(tmp_path / "lake")
    job.close_through(LAST)
    assert sum(name.endswith(".parquet") for name in stats_before) == 3 * 79
    assert get_file_stats(tmp_path / "lake") == stats_before


def test_days_close_only_after_both_streams_advance_and_late_rows_are_quarantined(
    spark, tmp_path
):
    def make_admission(message_id, month_day, received_day):
        return (
            message_id,
            f"KEY{message_id}",
            "PAIEMENT",
            day(month_day),
            datetime(2025, 11, received_day),
        )

    def run_batch(batch_id, admissions, request_received_day):
        request = (batch_id, "KEY1", None, datetime(2025, 11, request_received_day))
        write_table(
            tmp_path / f"admissions.parquet/{batch_id}.parquet",
            "admissions",
            admissions,
        )
        write_table(
            tmp_path / f"lookup_requests.parquet/{batch_id}",
            "lookup_requests",
            [request],
        )
        input_streams = map(
            Tables(spark, tmp_path).stream, ("admissions", "lookup_requests")
        )
        lake = CsvLake(spark, tmp_path / "lake")
        history_df = make_df(spark, "inscription")
        job = DailyRegister(
            *input_streams, history_df, lake, tmp_path / "job", FIRST, grace_days=0
        )
        job.drain()
        return job

    initial_admissions = [
        make_admission(1, "11-14", 14),
        make_admission(2, "11-15", 19),
    ]
    run_batch(0, initial_admissions, request_received_day=16)
    assert len(read_file_tree(tmp_path / "lake")) == 3 * 2

    job = run_batch(
        1,
        [*initial_admissions, make_admission(3, "11-14", 14)],
        request_received_day=30,
    )
    assert len(read_file_tree(tmp_path / "lake")) == 3 * 5
    assert to_multiset(job.rows().select("cle_bdf")) == {("KEY1",): 1}
    late_df = (
        job.late_rows().filter("inbox = 'admissions'").select("message_id", "timing")
    )
    assert to_multiset(late_df) == {(2, "received_late"): 1, (3, "day_closed"): 1}


def test_days_can_be_closed_before_first_micro_batch(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    lake = CsvLake(spark, tmp_path / "lake")
    input_streams = map(tables.stream, ("admissions", "lookup_requests"))
    job = DailyRegister(
        *input_streams, tables["inscription"], lake, tmp_path / "job", FIRST
    )
    job.close_through(FIRST)
    assert set(to_multiset(lake.read_stacked().select("feed"))) == {
        ("inscription",),
        ("radiation",),
    }


@pytest.mark.parametrize(
    "order", ["ordered halves", "stored order", "lagging admissions"]
)
@pytest.mark.parametrize("name", ["stream_daily_register", "stream_lookup_answers"])
def test_incremental_runs_match_single_batch_run(
    spark, data_dir, tmp_path, name, order
):
    sample_dir = data_dir / "sf0.001"
    input_dir = tmp_path / "inbox"
    query = getattr(streams, name)
    deliveries = [
        {"inscription": pq.read_table(sample_dir / "inscription.parquet")},
        {},
    ]
    for table in ("admissions", "lookup_requests"):
        rows = pq.read_table(sample_dir / f"{table}.parquet")
        rows = rows if order == "stored order" else rows.sort_by("received_at")
        split_index = len(rows) // (10 if order == f"lagging {table}" else 2)
        deliveries[0][table], deliveries[1][table] = (
            rows[:split_index],
            rows[split_index:],
        )
    for batch_id, delivery in enumerate(deliveries):
        for table, rows in delivery.items():
            (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, input_dir / f"{table}.parquet/{batch_id}.parquet")
        result_df = query(spark, input_dir, tmp_path / "out")
    batch_result = to_multiset(run_sql(sql_of(name), sample_dir))
    assert to_multiset(result_df) == batch_result
    assert (
        to_multiset(query(spark, input_dir, tmp_path / "out", complete=True))
        == batch_result
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_register",
        "stream_lookup_answers",
        "stream_delisting_match",
        "stream_overdue_watches",
    ],
)
def test_reverse_ordered_backlog_is_processed_in_micro_batches_and_steps(
    spark, odd, tmp_path, monkeypatch, expected, name
):
    for table in ("admissions", "lookup_requests", "inscription", "radiation"):
        rows = sorted(odd[table], key=lambda row: row[-1], reverse=True)
        for n in range(3):
            batch_rows = rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3]
            write_table(tmp_path / f"{table}.parquet/{n}.parquet", table, batch_rows)
    batch_result = expected(sql_of(name))
    monkeypatch.setattr(streams, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(
        base, "ROWS_PER_STEP", batch_result.total() // (1 if "overdue" in name else 3)
    )
    assert (
        to_multiset(getattr(streams, name)(spark, tmp_path, tmp_path / "out"))
        == batch_result
    )
    assert (tmp_path / "out/checkpoint/commits/2").exists()
    output_tables = ("closed", "answers", "confirmed", "alerts")
    assert (
        sum(
            len(StoredTable(spark, tmp_path / "out" / table).folders())
            for table in output_tables
        )
        > 1
    )


def test_running_job_emits_results_after_each_micro_batch(spark, tmp_path):
    def write_input_file(file_index, *rows):
        write_table(tmp_path / f"{file_index}.parquet", "inscription", rows)
        (tmp_path / f"{file_index}.parquet").rename(
            tmp_path / f"inscription.parquet/{file_index}.parquet"
        )

    (tmp_path / "inscription.parquet").mkdir()
    write_input_file(
        0, ("A", "SURVEILLANCE", "PAIEMENT", day("01-01"), None, day("01-01"))
    )
    job = OverdueWatches(
        Tables(spark, tmp_path).stream("inscription"), tmp_path / "job"
    )
    streaming_query = job.start(every="100 milliseconds")
    try:
        write_input_file(1, (None, None, None, None, None, day("01-01", 38)))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert to_multiset(job.alerts.read()) == {("A", day("01-01"), day("01-01", 37)): 1}
