"""Tests for streaming and incremental batch jobs, including out-of-order input and failures around commits."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql.functions import xxhash64

from slipcast.operators import joins, linking
from slipcast.plans import changes, changes_sql, features_sql, linking_sql
from slipcast.sources.keyed_table import KeyedTable
from slipcast.sources.schemas import (
    ISSUE,
    ISSUE_UPDATE,
    LINK,
    WORKLOG_ENTRY,
    SchemaError,
)
from slipcast.streaming import jobs, jobs_sql
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    write_tables,
)
from tests.trackers import edge_case_tables

STREAMING_JOBS = [
    pytest.param(
        jobs.stream_issue_state, [ISSUE_UPDATE], jobs_sql.ISSUE_STATES, id="issue state"
    ),
    pytest.param(
        jobs.stream_issue_facts,
        [ISSUE, LINK],
        linking_sql.ISSUE_FACTS,
        id="issue facts",
    ),
    pytest.param(
        jobs.stream_version_features,
        [ISSUE],
        features_sql.VERSION_FEATURES,
        id="features",
    ),
    pytest.param(
        jobs.stream_logged_time, [WORKLOG_ENTRY], jobs_sql.LOGGED_TIME, id="logged time"
    ),
    pytest.param(
        jobs.stream_overrun_labels,
        [ISSUE_UPDATE],
        changes_sql.MERGED_OVERRUN_LABEL,
        id="labels",
    ),
]
INCREMENTAL_BATCH_JOBS = [
    pytest.param(
        changes.merge_issue_updates,
        [ISSUE_UPDATE],
        changes_sql.MERGE_ISSUE_UPDATES,
        id="merge",
    ),
    pytest.param(
        changes.refresh_version_features,
        [ISSUE_UPDATE],
        changes_sql.MERGED_VERSION_FEATURES,
        id="refresh",
    ),
]


@contextmanager
def stopped_at_next_commit(after_it):
    """Inject a failure just before the next ``KeyedTable`` commit (after it if ``after_it``) and expect it to raise."""
    original_write = KeyedTable._write

    def failing_write(*args):
        if after_it:
            original_write(*args)
        raise InterruptedError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(KeyedTable, "_write", failing_write)
        yield


def run_incrementally_with_restarts(spark, job, arriving, tmp_path):
    """Feed the shuffled ``arriving`` tables to the job in three batches, injecting two failures during the second."""
    tables = edge_case_tables()
    for table in arriving:
        random.Random(table.name).shuffle(tables[table])
    folder = write_tables(
        tmp_path / "tables", tables | {table: tables[table][0::3] for table in arriving}
    )
    output_path = str(tmp_path / "output")

    job(spark, folder, output_path)
    for table in arriving:
        add_file(folder, table, tables[table][1::3])
    for after_commit in (False, True):
        with stopped_at_next_commit(after_commit):
            job(spark, folder, output_path)
    for table in arriving:
        add_file(folder, table, tables[table][2::3])
    return job(spark, folder, output_path), folder


@pytest.mark.parametrize(
    ("job", "arriving", "sql"), STREAMING_JOBS + INCREMENTAL_BATCH_JOBS
)
def test_records_are_processed_exactly_once_across_restarts(
    spark, tmp_path, no_broadcasts, job, arriving, sql
):
    result_df, folder = run_incrementally_with_restarts(spark, job, arriving, tmp_path)
    assert_matches_sql(result_df, sql, folder)


@pytest.mark.parametrize("tables", ["small_folder", "empty_folder"])
@pytest.mark.parametrize(("job", "arriving", "sql"), STREAMING_JOBS)
def test_final_stream_output_matches_batch_result(
    spark, request, tables, job, arriving, sql
):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    updates = edge_case_tables()[ISSUE_UPDATE]
    folder = write_tables(tmp_path / "tables", {ISSUE_UPDATE: updates[:100]})

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "output" / "progress" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_issue_state, spark, folder, str(tmp_path / "output"), "1 second"
        )
        try:
            wait_for_commit(0)
            add_file(folder, ISSUE_UPDATE, updates[100:])
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), jobs_sql.ISSUE_STATES, folder)


def test_new_hot_key_is_detected_in_the_micro_batch_it_arrives_in(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    tables = edge_case_tables()
    hot_key_shares = joins.hot_key_shares
    recorded_shares = []
    links = [
        link
        for link in tables[LINK]
        if None not in (link["cod_version"], link["cod_issue"])
    ]
    ((hot_version, _),) = Counter(link["cod_version"] for link in links).most_common(1)
    initial_links = [link for link in links if link["cod_version"] != hot_version]
    folder = write_tables(tmp_path / "tables", tables | {LINK: initial_links})
    output_path = str(tmp_path / "output")
    jobs.stream_issue_facts(spark, folder, output_path)

    def record_hot_key_shares(keys):
        recorded_shares.append(hot_key_shares(keys))
        return recorded_shares[-1]

    monkeypatch.setattr(joins, "hot_key_shares", record_hot_key_shares)
    add_file(
        folder, LINK, [link for link in links if link["cod_version"] == hot_version]
    )
    assert_matches_sql(
        jobs.stream_issue_facts(spark, folder, output_path),
        linking_sql.ISSUE_FACTS,
        folder,
    )
    assert {
        spark.range(hot_version, hot_version + 1).select(xxhash64("id")).first()[0]: 1.0
    } in recorded_shares


def test_streaming_delay_risk_matches_batch_scoring_of_final_issues(spark, tmp_path):
    result_df, folder = run_incrementally_with_restarts(
        spark, jobs.stream_delay_risk, [ISSUE_UPDATE], tmp_path
    )
    rows = result_df.collect()
    sql = f"SELECT cod_version, count(*), sum(n_issues) FROM ({changes_sql.MERGED_OVERRUN_LABEL}) GROUP BY cod_version"
    assert_same_rows([row[:3] for row in rows], run_sql(sql, folder)[1])
    assert [row.delay_risk for row in rows] == pytest.approx(
        [row.batch_risk for row in rows]
    )
    assert len({row.delay_risk for row in rows}) > 1


def test_delay_risk_stream_resolves_links_once_for_training_streaming_and_batch_scoring(
    spark, awkward_folder, monkeypatch
):
    first_links, calls = linking.first_links, []
    monkeypatch.setattr(
        linking, "first_links", lambda tracker: calls.append(1) or first_links(tracker)
    )
    rows = jobs.stream_delay_risk(spark, awkward_folder).collect()
    assert rows and [row.delay_risk for row in rows] == pytest.approx(
        [row.batch_risk for row in rows]
    )
    assert len(calls) == 1


def test_stream_raises_schema_error_on_missing_column(spark, tmp_path):
    for table, rows in edge_case_tables().items():
        columns = {
            name: data_type
            for name, data_type in table.columns.items()
            if name != "timespent"
        }
        add_file(tmp_path, replace(table, columns=columns), rows)
    with pytest.raises(SchemaError, match="timespent is missing"):
        jobs.stream_version_features(spark, str(tmp_path))
