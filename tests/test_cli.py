"""Test the CLI end to end, from importing a legacy dump to restoring a table."""

import json
from pathlib import Path

import pytest

from hireledger.cli import COMMANDS, main
from hireledger.entities import JOBS, USERS
from hireledger.operators.extracts import build_daily_batch
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming.loads import incremental_load
from tests.builders import DAY, OPEN_END, day, make_extract_row
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_load_and_restore(spark, data_root, warehouse, tmp_path, capsys):
    source = ["--source", f"{data_root}/sf0.001"]
    target = ["--target", warehouse.root]
    backup = ["--backups", str(tmp_path / "backups"), "--stamp", str(day(-1))]
    assert main(["adopt", *source, *target]) == 0
    before = warehouse.table("users").read()
    assert main(["backup", *target, *backup]) == 0
    assert (
        main(["load", "--table", "users", *source, *target, "--run-date", str(DAY)])
        == 0
    )
    assert warehouse.history(USERS).loaded_through == DAY
    assert (
        main(
            [
                "first-load",
                "--entity",
                "users",
                *source,
                *target,
                "--run-date",
                str(DAY),
            ]
        )
        == 1
    )
    written_files = list(Path(warehouse.root, "users").rglob("*.parquet"))
    assert main(["restore", "--entity", "users", *target, *backup]) == 0
    assert_same_rows(warehouse.table("users").read(), before)
    assert warehouse.history(USERS).loaded_through is None
    assert main(["unused-folders", *target]) == 0
    assert set(capsys.readouterr().out.split()) == {
        str(file.parent) for file in written_files
    }


def test_query_writes_output(spark, data_root, tmp_path):
    source = ["--source", f"{data_root}/sf0.001"]
    assert (
        main(
            [
                "query",
                "--name",
                "orphan_references",
                *source,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
    assert main(["query", "--name", "no_such_query", *source]) == 1


def test_query_uses_given_run_date_or_defaults_to_today(spark, folder, tmp_path):
    folder.land(
        JOBS,
        *(
            make_extract_row(JOBS, f"job{offset}", on=offset, record_type_name="RPO")
            for offset in (0, 5, 9)
        ),
    )
    query = ["query", "--name", "open_jobs_list", "--source", str(folder.path)]
    for count, date_args in enumerate(
        [["--arguments", f"run_date={DAY}"], ["--run-date", str(day(5))], []], 1
    ):
        assert main([*query, *date_args, "--output", str(tmp_path / str(count))]) == 0
        assert spark.read.parquet(str(tmp_path / str(count))).count() == count
    assert (
        main([*query, "--arguments", "colour=1"])
        == main([*query, "--arguments", "run_date=soon"])
        == 1
    )


def test_ingest_partitions_json_extracts_by_date_for_batch_and_streaming(
    spark, warehouse, tmp_path, capsys
):
    landing = Landing(spark, str(tmp_path / "landing"))
    path_args = ["--source", landing.folder, "--target", warehouse.root]
    for offset in (0, 1):
        input_dir = tmp_path / f"delivery{offset}"
        input_dir.mkdir()
        # The second line is synthetic and deliberately malformed.
        (input_dir / "users.json").write_text(
            json.dumps(make_extract_row(USERS, "u1", on=offset), default=str)
            + "\n{broken"
        )
        assert (
            main(
                ["ingest", "--extract", "users", "--folder", str(input_dir), *path_args]
            )
            == 0
        )
    assert (
        main(["first-load", "--entity", "users", *path_args, "--run-date", str(DAY)])
        == 0
    )
    incremental_load(landing.stream(USERS), USERS, warehouse)
    assert_same_rows(
        warehouse.history(USERS).read(USERS.key).drop("row_no"),
        [("u1", DAY, DAY), ("u1", day(1), OPEN_END)],
    )
    build_daily_batch(landing.extract(USERS), USERS, DAY).explain("formatted")
    assert (
        "= 2025-10-28"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )


@pytest.fixture(scope="module")
def live(spark, data_root, tmp_path_factory):
    """Return a warehouse that has completed its first nightly run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("live")))
    path_args = ["--source", f"{data_root}/sf0.001", "--target", warehouse.root]
    nightly_args = [
        "--run-date",
        str(DAY),
        "--logs",
        str(tmp_path_factory.mktemp("quiet_logs")),
    ]
    assert (
        main(["adopt", *path_args]) == main(["night", *path_args, *nightly_args]) == 0
    )
    return warehouse


def test_nightly_run_alerts_on_count_mismatch_without_log_warnings(live):
    digest = live.table("warning_digest").read().collect()
    alerts = live.table("alerts").read().collect()
    assert {row.subject for row in digest + alerts} == {
        f"WARNING messages in logs found {DAY}"
    }
    assert any(
        row.body_line.startswith("counts of submittals disagree, warehouse is ahead")
        for row in digest
    )
    assert ("submittals", "warehouse") in {
        (row.origin, row.larger_side) for row in alerts
    }


@pytest.mark.parametrize(
    ("commands", "written"),
    [
        ("resync --entity users --source S --run-date 2025-10-29", "users"),
        ("catch-up --entity users --source S; settle --entity users", "users"),
        ("stream --feed users --source S --full-extract D", "users"),
        ("replay --entity users --source S --first-day 2025-10-29", "users"),
        (
            "repair --entity users --source S --ids a b --first-day 2024-01-01 --last-day D --run-date D",
            "users",
        ),
        ("upsert-contacts --source S --run-date D", "contacts"),
        (
            "stream --feed saves --source S; stream --feed warnings --source S",
            "log_warnings",
        ),
        (
            "stream --feed inventory --source S; inventory --source S --run-date D",
            "open_inventory",
        ),
        (
            "stream --feed contacts --source S; stream --feed submittals --source S; audit --source S --run-date D",
            "job_count_log",
        ),
        ("archive --cutoff 2021-01-01", "placements_archive"),
        ("roll-back --entity users --day 2025-01-01; compact --entity users", "users"),
        ("close-vanished --entity users --source S --run-date D", "users"),
    ],
)
def test_commands_on_trial_copy_do_not_modify_live_warehouse(
    live, warehouse, data_root, commands, written
):
    def run_command(command):
        placeholders = {"S": f"{data_root}/sf0.001", "D": str(DAY), "LIVE": live.root}
        assert (
            main(
                [
                    *(placeholders.get(arg, arg) for arg in command.split()),
                    "--target",
                    warehouse.root,
                ]
            )
            == 0
        )

    run_command("adopt --source S --live LIVE")
    before = live.table(written).parts, warehouse.table(written).parts
    for command in commands.split(";"):
        run_command(command)
    assert live.table(written).parts == before[0]
    assert warehouse.table(written).parts != before[1]
    assert not warehouse.table(written).read().isEmpty()
