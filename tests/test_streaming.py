"""Tests that streaming queries produce correct tables regardless of batching, duplicates or interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireledger.entities import CONTACTS, JOBS, PLACEMENTS
from hireledger.functions.instants import window_bounds
from hireledger.plans.defaults import select_listing_columns
from hireledger.plans.expected import expected_sql
from hireledger.streaming import counts, loads, queries
from tests.builders import DAY, OPEN_END, DataFolder, day, make_extract_row
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_tables
from tests.stops import stop_before_publishing


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """Return a source with the full dataset that the tests ingest incrementally."""
    folder = DataFolder(spark, tmp_path_factory.mktemp("whole"))
    write_edge_case_tables(folder, seed=3)
    return folder.source


def read_parquet_rows(path):
    return pq.read_table(Path(path)).to_pylist()


def make_unordered_batches(rows):
    """Split rows randomly into three batches; the last also replays part of the first."""
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[0::3], shuffled[1::3], shuffled[2::3] + shuffled[0::6]]


def make_date_ordered_batches(rows):
    """Split rows into three batches of complete extracts; the last also replays the first two."""
    date_groups = [(day(-1), DAY), (day(1),), (day(-1), DAY, day(1), day(2), day(5))]
    return [
        [row for row in rows if row["extract_date"] in extract_dates]
        for extract_dates in date_groups
    ]


def run_batches_with_interruption(batches, write_batch, run_stream, stop_at):
    """Run the stream after writing each batch, failing the second run just before it publishes ``stop_at``."""
    for batch_index, rows in enumerate(batches):
        write_batch(*rows)
        if batch_index == 1:
            with pytest.raises(
                StreamingQueryException, match="stopped"
            ), stop_before_publishing(stop_at, OSError):
                run_stream()
        else:
            run_stream()


def expected(query, source):
    return run_sql(expected_sql(query), source.folder)[1]


def test_job_history(whole, folder, warehouse):
    warehouse.adopt_dumps(whole, JOBS)
    rows = read_parquet_rows(whole.extract_path(JOBS))
    run_batches_with_interruption(
        make_date_ordered_batches(rows),
        lambda *batch: folder.land(JOBS, *batch),
        lambda: loads.incremental_load(
            folder.source.stream(JOBS), JOBS, warehouse, full_extract=DAY
        ),
        stop_at="jobs",
    )
    assert_same_rows(
        select_listing_columns(warehouse.table("jobs").read(), JOBS),
        expected(queries.stream_job_history, whole),
    )
    late_rows = {
        (row["id"], row["lastmodifieddate"], row["extract_date"])
        for row in rows
        for window in [range(*window_bounds(row["extract_date"]))]
        if row["extract_date"] != DAY
        and row["createddate"] not in window
        and row["lastmodifieddate"] not in window
    }
    assert late_rows
    assert_same_rows(
        warehouse.table("jobs_late_rows")
        .read()
        .select("id", "lastmodifieddate", "extract_date"),
        late_rows,
    )
    rejects_df = warehouse.rejects(JOBS).read().select("job_id", "effective_date")
    assert rejects_df.count() == rejects_df.distinct().count() > 0


def test_extract_split_across_micro_batches_loses_no_rows(folder, warehouse):
    folder.dump(JOBS)
    warehouse.adopt_dumps(folder.source, JOBS)
    first_batch = [
        make_extract_row(JOBS, "a", minute=5, record_type_name="RPO"),
        make_extract_row(JOBS, "refused", open_date="TBD"),
    ]
    for batch in (
        first_batch,
        [
            make_extract_row(JOBS, "a", status="Closed"),
            make_extract_row(JOBS, "b", record_type_name="RPO"),
        ],
        first_batch,
    ):
        folder.land(JOBS, *batch)
    loads.incremental_load(
        folder.source.stream(JOBS, files_per_batch=1), JOBS, warehouse
    )
    counts.stream_inventory(folder.source.stream(JOBS, files_per_batch=1), warehouse)
    versions_df = warehouse.history(JOBS).read("status").drop("row_no")
    assert_same_rows(
        versions_df, [("a", None, DAY, OPEN_END), ("b", None, DAY, OPEN_END)]
    )
    assert warehouse.rejects(JOBS).read().count() == 1
    assert warehouse.table("open_inventory").read().collect() == [(DAY, 2)]


def test_contact_upserts(whole, folder, warehouse):
    run_batches_with_interruption(
        make_unordered_batches(read_parquet_rows(whole.extract_path(CONTACTS))),
        lambda *batch: folder.land(CONTACTS, *batch),
        lambda: loads.stream_upserts(
            folder.source.stream(CONTACTS), CONTACTS, warehouse
        ),
        stop_at="contacts",
    )
    contacts_df = warehouse.table("contacts").read().select(*CONTACTS.columns)
    assert_same_rows(contacts_df, expected(queries.stream_contact_upsert, whole))


def test_update_counts(whole, folder, warehouse):
    run_batches_with_interruption(
        make_unordered_batches(read_parquet_rows(whole.extract_path(PLACEMENTS))),
        lambda *batch: folder.land(PLACEMENTS, *batch),
        lambda: counts.stream_update_counts(
            folder.source.stream(PLACEMENTS), PLACEMENTS, warehouse, DAY
        ),
        stop_at="placements_saves",
    )
    assert_same_rows(
        warehouse.table("placements_saves").read(),
        expected(queries.stream_change_counts, whole),
    )


def test_warning_counts(whole, folder, warehouse):
    run_batches_with_interruption(
        [*make_unordered_batches(read_parquet_rows(whole.log_path)), []],
        lambda *batch: folder.ship(*(tuple(row.values()) for row in batch)),
        lambda: counts.stream_warning_counts(folder.source.log_stream(), warehouse),
        stop_at="log_warnings",
    )
    assert_same_rows(
        warehouse.table("log_warnings").read(),
        expected(queries.stream_log_warnings, whole),
    )
