"""Tests that streaming results match batch results despite out-of-order input, a crash and restarts."""

import random
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.cli import main
from starsift.plans import streams_sql
from starsift.plans.serving import load_saved_scorer
from starsift.schema import TABLE_SCHEMAS
from starsift.sources.store import VersionedStore
from starsift.sources.tables import load, read_stream
from starsift.streaming import drift, scoring, service, tasks
from tests.support import make_arrow_table, assert_matches_sql, read_rows


def _build_scoring_stream(stream, folder, data_dir):
    return scoring.answers(
        stream, load_saved_scorer(stream.sparkSession, data_dir), folder
    )


def _drift(stream, folder, data_dir):
    train_df = load(stream.sparkSession, data_dir, "split_rows").filter(
        "split = 'train'"
    )
    return drift.running_drift(
        stream.filter("split IN ('val', 'test')"), train_df, folder
    )


def _build_task_stream(stream, folder, _):
    live_table = tasks.task_states(stream, folder)
    columns = (
        "dag_id",
        "task_id",
        "execution_date",
        "event_id",
        "duration_sec",
        "status",
        "created_at",
    )
    return replace(live_table, read=lambda: live_table.read().select(*columns))


def _wrap_api_call_builder(builder):
    return lambda stream, folder, _: builder(stream, folder)


STREAM_CASES = {
    "rates": (
        "api_calls",
        _wrap_api_call_builder(service.request_rates),
        streams_sql.STREAM_REQUEST_RATE,
    ),
    "errors": (
        "api_calls",
        _wrap_api_call_builder(service.error_mix),
        streams_sql.STREAM_ERROR_MIX,
    ),
    "alerts": (
        "api_calls",
        _wrap_api_call_builder(service.alerts),
        streams_sql.STREAM_SLO_ALERTS,
    ),
    "labels": (
        "api_calls",
        _wrap_api_call_builder(service.label_distribution),
        streams_sql.STREAM_LABEL_DISTRIBUTION,
    ),
    "answers": (
        "score_requests",
        _build_scoring_stream,
        streams_sql.STREAM_SCORE_REQUESTS,
    ),
    "tasks": ("task_events", _build_task_stream, streams_sql.TASK_STATES),
    "drift": ("split_rows", _drift, streams_sql.STREAM_FEATURE_DRIFT),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_batch_result_after_crash_and_restart(
    spark, awkward_dir, tmp_path, name
):
    table, builder, sql = STREAM_CASES[name]
    rows = read_rows(awkward_dir, table)
    input_dir = tmp_path / "inbox"
    random.Random(0).shuffle(rows)
    input_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            make_arrow_table(table, rows[part::3]), input_dir / f"{part}.parquet"
        )

    def build_live_table():
        stream = read_stream(
            spark, str(input_dir), TABLE_SCHEMAS[table], files_per_batch=1
        )
        return builder(stream, str(tmp_path / "table"), awkward_dir)

    def apply_and_crash(batch_df, batch_id):
        first_run.apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after the write but before Spark's commit")

    write_input_file(0)
    write_input_file(1)
    first_run = build_live_table()
    with pytest.raises(StreamingQueryException, match="stopped after the write"):
        replace(first_run, apply=apply_and_crash).catch_up()
    write_input_file(2)
    assert_matches_sql(build_live_table().catch_up(), sql, awkward_dir)


def test_watermark_drops_only_late_calls_and_logs_count(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "rates")
    input_dir.mkdir()
    for part, hours in enumerate([[12], [10, 2, 12]]):
        calls = [
            {"call_id": hour, "called_at": datetime(2025, 1, 1, hour), "endpoint": "/"}
            for hour in hours
        ]
        pq.write_table(
            make_arrow_table("api_calls", calls), input_dir / f"{part}.parquet"
        )
        assert (
            main(
                [
                    "stream-rates",
                    str(input_dir),
                    output_dir,
                    "--horizon",
                    "3 hours",
                    "--state-partitions",
                    "3",
                ]
            )
            == 0
        )
    rates = VersionedStore(spark, output_dir).read().filter("scope = 'all'").collect()
    assert {row.window_start.hour: row.n_calls for row in rates} == {10: 1, 12: 1}
    assert caplog.text.count("dropped") == caplog.text.count("dropped 1 rows") == 1
    assert len(list(tmp_path.glob("rates/_checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_scoring_batches_are_compacted_into_one_manifest_entry_per_hour(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    request = {
        "received_at": datetime(2025, 1, 1, 9),
        "endpoint": "/predict",
        "body": '{"texts": ["good"]}',
    }
    for part in range(4):
        rows = [
            request | {"request_id": request_id} for request_id in (part, *[99] * 50)
        ]
        pq.write_table(
            make_arrow_table("score_requests", rows), tmp_path / f"inbox/{part}.parquet"
        )
    stream = read_stream(
        spark,
        str(tmp_path / "inbox"),
        TABLE_SCHEMAS["score_requests"],
        files_per_batch=1,
    )
    responses_df = _build_scoring_stream(
        stream, str(tmp_path / "table"), tiny_dir
    ).catch_up()
    assert sorted(row.request_id for row in responses_df.collect()) == [0, 1, 2, 3, 99]
    assert (
        len({path.stat().st_size for path in tmp_path.glob("table/_manifests/*.json")})
        == 1
    )
    assert len(responses_df.inputFiles()) == 1


def test_drift_is_reported_for_empty_stream(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = read_stream(spark, str(tmp_path / "inbox"), TABLE_SCHEMAS["split_rows"])
    report = _drift(stream, str(tmp_path / "table"), awkward_dir).catch_up().collect()
    assert [tuple(row[1:]) for row in report] == [(0, 0.0, False, False)] * 12
