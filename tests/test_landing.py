"""Test the readers for extracts, API responses and log files. The malformed lines are synthetic."""

import json

import pytest

from hireledger.entities import BILLING_TERMS, COMPANIES
from hireledger.errors import ColumnMismatchError, TableNotFoundError
from hireledger.plans.loads.ingest import ingest_extract
from hireledger.plans.logs.digest import WARNING_DIGEST, write_warning_digest
from hireledger.sources.landing import Landing, read_envelopes, read_extract
from hireledger.sources.logs import read_logs
from tests.builders import DAY, day
from tests.compare import assert_same_rows


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_json_ingest_maps_fields_by_name_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    valid_record = {
        "name": "",
        "attributes": {"type": "Account"},
        "id": "c1",
        "colour": "red",
        "website": " é\n",
    }
    wrong_type_line = '{"id": "c2", "createddate": "yesterday"}'
    write(
        tmp_path / f"in/extract_date={DAY}/1.json",
        f"{json.dumps(valid_record)}\n{{broken\n{json.dumps(valid_record)}\n",
    )
    write(tmp_path / f"in/extract_date={day(1)}/1.json", wrong_type_line)
    write(tmp_path / f"in/extract_date={day(1)}/2.json", "")
    records_df = ingest_extract(COMPANIES, str(tmp_path / "in"), warehouse)
    assert set(records_df.columns) == {*COMPANIES.source_types, "extract_date"}
    actual_df = records_df.select("id", "name", "industry", "website", "extract_date")
    assert actual_df.collect() == [("c1", "", None, " é\n", DAY)] * 2
    assert_same_rows(
        warehouse.table("companies_unreadable_lines").read().select("line"),
        [("{broken",), (wrong_type_line,)],
    )


def test_json_load_fails_on_malformed_line(spark, tmp_path):
    write(tmp_path / "crm_billing_terms.json/1.json", '{"name": "Net 30", "id": "t1"}')
    source = Landing(spark, str(tmp_path), file_format="json")
    assert source.source(BILLING_TERMS).collect() == [("t1", "Net 30", None, None)]
    write(tmp_path / "crm_billing_terms.json/2.json", "{broken")
    with pytest.raises(Exception, match="2.json"):
        source.source(BILLING_TERMS).collect()


def test_read_extract_raises_on_missing_column(spark, tmp_path):
    spark.sql("SELECT 't1' AS id, 'Net 30' AS name, 0L AS createddate").write.parquet(
        str(tmp_path / "terms")
    )
    with pytest.raises(ColumnMismatchError, match="active__c"):
        read_extract(spark, str(tmp_path / "terms"), BILLING_TERMS)


@pytest.mark.parametrize("indent", [None, 2])
def test_read_envelopes_explodes_records_with_positions(spark, tmp_path, indent):
    pages = [
        [{"id": "s1", "name": ""}, None, {"id": "s2", "name": 'two\n"lines"'}],
        [],
        None,
    ]
    for page_no, records in enumerate(pages, 1):
        response = {"response_id": 7, "page_no": page_no, "records": records}
        write(tmp_path / f"{page_no}.json", json.dumps(response, indent=indent))
    records_df = read_envelopes(spark, str(tmp_path), one_per_file=bool(indent))
    expected = [(1, 1, "s1", ""), (1, 3, "s2", 'two\n"lines"')]
    assert_same_rows(records_df.select("page_no", "record_no", "id", "name"), expected)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = ["x" * 2000 if i == 40 else "é" * (i % 9) for i in range(500)]
    write(tmp_path / "my logs/a+b %20.log", "\n".join(lines))
    write(tmp_path / "my logs/old/a.log", "one\r\n\r\nthree\r\n")
    expected = [("a+b %20.log", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert_same_rows(
        read_logs(session, str(tmp_path / "my logs"), recursive=False), expected
    )
    expected += [
        ("old/a.log", 1, "one"),
        ("old/a.log", 2, ""),
        ("old/a.log", 3, "three"),
    ]
    assert_same_rows(read_logs(session, str(tmp_path / "my logs")), expected)


def test_writes_warning_digest_for_log_directory(warehouse, tmp_path):
    warning_line = f"WARNING {DAY} 06:00:00,000 Write stopped"
    info_line = f"INFO {DAY} 06:00:01,000 Level is WARNING"
    ignored_lines = [
        f"WARNING {day(-1)} 06:00:00,000 Old",
        f"WARNING {DAY} 06:00:00,000 Atribute absent",
    ]
    write(
        tmp_path / "logs/jobs.log", "\n".join([*ignored_lines, warning_line, info_line])
    )
    for name in ("console.txt", "repair.LOG", "trial/jobs.log"):
        write(tmp_path / "logs" / name, warning_line)

    def run_digest(run_date, **options):
        write_warning_digest(str(tmp_path / "logs"), warehouse, run_date, **options)
        return warehouse.table(WARNING_DIGEST).read().collect()

    subject = "WARNING messages in logs found 2025-10-28"
    assert run_digest(DAY) == [
        ("jobs.log", 3, subject, 2, f"jobs.log: {warning_line}"),
        ("jobs.log", 4, subject, 2, f"jobs.log: {info_line}"),
    ]
    assert [row.file_path for row in run_digest(DAY, recursive=True)] == [
        "jobs.log",
        "jobs.log",
        "trial/jobs.log",
    ]
    no_warnings_message = "No warning messages found in logs for today."
    assert run_digest(day(1)) == [
        (
            None,
            None,
            "Normal performance for scripts 2025-10-29",
            0,
            no_warnings_message,
        )
    ]


def test_reads_logs_with_hidden_or_special_file_names(warehouse, tmp_path):
    names = ["_a.log", ".a.log", "a:b.log", "a[1]*.log", "a=b %41.log", "_old/a:b.log"]
    for name in names:
        write(tmp_path / "logs" / name, f"first\nWARNING {DAY} in {name}")
    write(
        tmp_path / "logs/file_path=_c%3A.log/first_line=41/piece",
        f"first\nWARNING {DAY} in _c:.log",
    )
    write_warning_digest(str(tmp_path / "logs"), warehouse, DAY, recursive=True)
    locations = [*((name, 2) for name in names), ("_c:.log", 42)]
    digest_df = (
        warehouse.table(WARNING_DIGEST)
        .read()
        .select("file_path", "line_no", "body_line")
    )
    assert_same_rows(
        digest_df,
        [
            (name, line_no, f"{name}: WARNING {DAY} in {name}")
            for name, line_no in locations
        ],
    )


def test_warning_digest_raises_on_missing_log_directory(warehouse, tmp_path):
    with pytest.raises(TableNotFoundError):
        write_warning_digest(str(tmp_path / "nowhere"), warehouse, DAY)


def test_quarantined_lines_are_preserved_across_ingests(warehouse, tmp_path):
    write(tmp_path / "first/1.json", "{broken")
    write(tmp_path / "clean/1.json", '{"id": "c1"}')
    for name in ("first", "first", "clean"):
        ingest_extract(COMPANIES, str(tmp_path / name), warehouse)
    assert_same_rows(
        warehouse.table("companies_unreadable_lines").read().select("line"),
        [("{broken",)],
    )
