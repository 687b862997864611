"""Test that skipped, late, duplicate and partial daily extracts produce the same tables as an in-order load."""

import csv
import logging
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hireledger.entities import JOBS, USERS
from hireledger.errors import WarehouseError
from hireledger.functions.rules import inventory_rules
from hireledger.plans.defaults import select_listing_columns
from hireledger.plans.expected import expand_sql, expected_sql
from hireledger.plans.loads import history
from hireledger.plans.loads.queries import keep_change_trail
from hireledger.plans.maintenance.upkeep import roll_back
from hireledger.sources.exports import list_unused_exports
from hireledger.streaming.counts import stream_inventory
from hireledger.streaming.loads import incremental_load
from tests.builders import DAY, OPEN_END, DataFolder, day, make_extract_row, version
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_tables
from tests.stops import SimulatedCrash, stop_before_publishing

EARLIER = day(-30)

# Job statuses in three daily extracts. "blink" reverts, so its last row looks unchanged until day 1 is loaded.
STATUSES_BY_DAY = {
    0: {"steady": "Hold"},
    1: {"steady": "Open", "blink": "Hold", "only": "Open"},
}
STATUSES_BY_DAY[2] = {"steady": "Closed", "blink": "Open", "bystander": "Hold"}
EXPECTED_HISTORY = [
    ("steady", "Open", EARLIER, day(-1)),
    ("steady", "Hold", DAY, DAY),
    ("steady", "Open", day(1), day(1)),
    ("steady", "Closed", day(2), OPEN_END),
    ("blink", "Open", EARLIER, DAY),
    ("blink", "Hold", day(1), day(1)),
    ("blink", "Open", day(2), OPEN_END),
    ("only", "Open", day(1), OPEN_END),
    ("bystander", "Open", EARLIER, day(1)),
    ("bystander", "Hold", day(2), OPEN_END),
]


def build_extract(offset):
    return [
        make_extract_row(JOBS, job, on=offset, status=status)
        for job, status in STATUSES_BY_DAY[offset].items()
    ]


def read_status_history(warehouse):
    return warehouse.history(JOBS).read("status").drop("row_no")


def read_changed_cells(warehouse):
    return (
        warehouse.changed_cells(JOBS)
        .read()
        .select("job_id", "run_date", "old_value", "new_value")
    )


def read_raw_export(warehouse):
    files = Path(warehouse.exports).rglob("*.csv")
    rows = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    return [(row["job_id"], row["status"], row["effective_date"]) for row in rows]


def assert_matches_in_order_load(warehouse):
    assert_same_rows(read_status_history(warehouse), EXPECTED_HISTORY)
    expected_changes = [
        (new[0], new[2], old[1], new[1])
        for old, new in zip(EXPECTED_HISTORY, EXPECTED_HISTORY[1:])
        if old[0] == new[0]
    ]
    assert_same_rows(read_changed_cells(warehouse), expected_changes)
    expected_export = [
        (job, status, str(start))
        for job, status, start, _ in EXPECTED_HISTORY
        if start != EARLIER
    ]
    assert_same_rows(read_raw_export(warehouse), expected_export)


@pytest.fixture
def adopted(folder, warehouse):
    folder.dump(
        JOBS,
        *(version(JOBS, job, EARLIER, status="Open") for job in STATUSES_BY_DAY[2]),
    )
    warehouse.adopt_dumps(folder.source, JOBS)
    return folder.source, warehouse


def test_default_catch_up_backfills_skipped_day(adopted, folder, warehouse, caplog):
    folder.land(JOBS, *build_extract(0), *build_extract(1), *build_extract(2))
    with caplog.at_level(logging.WARNING, "hireledger"):
        for offset in (0, 2):
            history.load_jobs(*adopted, day(offset))
    assert f"jobs: skipped {day(1)}" in caplog.text
    with pytest.raises(SimulatedCrash), stop_before_publishing("jobs"):
        history.catch_up(JOBS, *adopted)
    history.catch_up(JOBS, *adopted)
    assert_matches_in_order_load(warehouse)
    assert list(warehouse.history(JOBS).loaded_days) == [DAY, day(1), day(2)]
    assert f"{warehouse.exports}.aside/jobs-{day(2)}" in list_unused_exports(
        warehouse.spark, warehouse.exports
    )

    history.load_jobs(*adopted, DAY)
    assert_matches_in_order_load(warehouse)


def test_default_catch_up_completes_partially_loaded_day(adopted, folder, warehouse):
    folder.land(JOBS, *build_extract(0), *build_extract(1)[:1], *build_extract(2))
    history.catch_up(JOBS, *adopted)
    folder.land(JOBS, *build_extract(1)[1:])
    history.catch_up(JOBS, *adopted)
    assert_matches_in_order_load(warehouse)


def test_late_rows_are_merged_or_rejected_after_compaction(adopted, folder, warehouse):
    folder.land(JOBS, *build_extract(2))
    history.catch_up(JOBS, *adopted)
    warehouse.history(JOBS).settle()
    assert warehouse.table("jobs").parts.keys() == {"open", "closed"}
    folder.land(JOBS, *build_extract(1))
    history.catch_up(JOBS, *adopted)
    assert_same_rows(
        read_status_history(warehouse).filter("job_id != 'steady'"),
        EXPECTED_HISTORY[4:],
    )
    rejects_df = (
        warehouse.rejects(JOBS)
        .read()
        .select("job_id", "effective_date", "reject_reason")
    )
    assert_same_rows(
        rejects_df, [("steady", day(1), f"an open version starts later, on {day(2)}")]
    )


def test_stream_backfills_late_day_and_ignores_redelivery(adopted, folder, warehouse):
    def land_and_load(*offsets):
        folder.land(JOBS, *(row for offset in offsets for row in build_extract(offset)))
        incremental_load(folder.source.stream(JOBS), JOBS, warehouse)
        return warehouse.table("jobs").parts

    land_and_load(0, 2)
    assert land_and_load(1) == land_and_load(0, 1)
    assert_matches_in_order_load(warehouse)

    roll_back(JOBS, warehouse, DAY)
    land_and_load(1, 2)
    assert_matches_in_order_load(warehouse)


def test_same_day_revert_in_later_batch_restores_stored_version(folder, warehouse):
    stored_versions = [
        ("a", "Open", EARLIER, OPEN_END),
        ("aborted", "Open", DAY, OPEN_END),
    ]
    folder.dump(
        JOBS,
        *(
            version(JOBS, job, start, status=status)
            for job, status, start, _ in stored_versions
        ),
    )
    warehouse.adopt_dumps(folder.source, JOBS)
    original_rows = warehouse.history(JOBS).read().collect()
    for minute, status in enumerate(["Hold", "Open"]):
        folder.land(
            JOBS,
            *(
                make_extract_row(JOBS, job, minute=minute, status=status)
                for job, *_ in stored_versions
            ),
        )
    incremental_load(folder.source.stream(JOBS, files_per_batch=1), JOBS, warehouse)
    assert_same_rows(
        warehouse.history(JOBS).read().select(*original_rows[0].asDict()), original_rows
    )
    assert read_changed_cells(warehouse).isEmpty() and not read_raw_export(warehouse)


def test_later_batch_overwrites_record_with_same_timestamp(folder, warehouse):
    folder.dump(USERS)
    warehouse.adopt_dumps(folder.source, USERS)
    for title in ("Zookeeper", "Accountant"):
        folder.land(USERS, make_extract_row(USERS, "u", title=title))
    incremental_load(folder.source.stream(USERS, files_per_batch=1), USERS, warehouse)
    assert_same_rows(
        warehouse.history(USERS).read("title").drop("row_no"),
        [("u", "Accountant", DAY, OPEN_END)],
    )


@pytest.mark.parametrize("entity", [JOBS, USERS], ids=lambda entity: entity.name)
def test_out_of_order_dirty_rows_match_in_order_daily_loads(
    spark, folder, warehouse, tmp_path, entity
):
    full_dataset = DataFolder(spark, tmp_path / "whole")
    write_edge_case_tables(full_dataset, seed=5)
    warehouse.adopt_dumps(full_dataset.source, entity)
    rows = pq.read_table(full_dataset.source.extract_path(entity)).to_pylist()
    random.Random(0).shuffle(rows)
    for batch in (rows[0::3], rows[1::3], rows[2::3] + rows[0::6]):
        folder.land(entity, *batch)
    incremental_load(folder.source.stream(entity, files_per_batch=1), entity, warehouse)
    _, expected = run_sql(
        expand_sql(f"SELECT ${entity.name}_listing FROM {entity.name}_batches_merged"),
        str(full_dataset.path),
    )
    assert_same_rows(
        select_listing_columns(warehouse.table(entity.name).read(), entity), expected
    )
    if entity.compared:
        _, expected_changes = run_sql(
            expected_sql(keep_change_trail), str(full_dataset.path)
        )
        assert_same_rows(
            warehouse.changed_cells(entity).read(),
            [row[1:] for row in expected_changes if row[0] == entity.name],
        )


def test_inventory_stream_counts_late_day_and_rejects_rule_changes(folder, warehouse):
    def land_and_count(offset, **company_by_job):
        rows = (
            make_extract_row(
                JOBS, job, on=offset, record_type_name="RPO", company_name=name
            )
            for job, name in company_by_job.items()
        )
        folder.land(JOBS, *rows)
        stream_inventory(folder.source.stream(JOBS), warehouse, inventory_rules("Acme"))
        return sorted(map(tuple, warehouse.table("open_inventory").read().collect()))

    land_and_count(0, a="Client", own="Acme Ltd")
    assert land_and_count(2, b="Acme") == [(DAY, 1), (day(2), 1)]
    assert (
        land_and_count(1, b="Client", c="Client")
        == land_and_count(0, a="Client")
        == [(DAY, 1), (day(1), 3), (day(2), 2)]
    )
    with pytest.raises(WarehouseError, match="other rules"):
        stream_inventory(folder.source.stream(JOBS), warehouse)
