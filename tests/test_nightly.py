"""Tests that restarting a failed nightly run produces the same tables as an uninterrupted run."""

import logging

import pytest

from hireledger.entities import VERSIONED
from hireledger.errors import WarehouseError
from hireledger.plans.loads.nightly import DONE, require_done, run_night
from hireledger.sources.warehouse import trial
from tests.builders import DAY
from tests.compare import assert_same_rows
from tests.stops import stop_before_publishing


def test_failed_load_blocks_only_audit_and_restart_completes_run(
    spark, data_root, caplog
):
    source, baseline_warehouse = trial(spark, f"{data_root}/sf0.001", *VERSIONED)
    with caplog.at_level(logging.WARNING, "hireledger"):
        require_done(run_night(source, baseline_warehouse, DAY))
    assert "counts of submittals disagree, warehouse is ahead by" in caplog.text

    _, interrupted_warehouse = trial(spark, f"{data_root}/sf0.001", *VERSIONED)
    with stop_before_publishing("placements", OSError):
        outcomes = run_night(source, interrupted_warehouse, DAY)
    assert {job: outcome for job, outcome in outcomes.items() if outcome != DONE} == {
        "placements": "failed: stopped before publishing placements",
        "count_audit": "waiting: placements",
    }
    assert (
        not interrupted_warehouse.table("warning_digest")
        .read()
        .filter("body_line LIKE 'placements failed%'")
        .isEmpty()
    )
    with pytest.raises(WarehouseError, match="placements"):
        require_done(outcomes)

    parts_before_restart = interrupted_warehouse.table("users").parts
    require_done(run_night(source, interrupted_warehouse, DAY))
    assert interrupted_warehouse.table("users").parts == parts_before_restart
    assert interrupted_warehouse.table_names() == baseline_warehouse.table_names()
    for name in baseline_warehouse.table_names():
        assert_same_rows(
            interrupted_warehouse.table(name).read().drop("row_no"),
            baseline_warehouse.table(name).read().drop("row_no"),
        )
