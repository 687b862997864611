"""Test value parsers, timestamp conversions and business rules on hand-written edge cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hireledger.entities import ENTITIES, VERSIONED
from hireledger.functions import instants, values
from hireledger.functions.rules import inventory_rules
from hireledger.operators.conform import normalize_missing, widen_numerics
from hireledger.sources.landing import Landing
from tests.builders import OPEN_END, make_df

NAN, INFINITY = float("nan"), float("inf")
JANUARY_5 = date(2024, 1, 5)

PARSER_CASES = {
    "dates": (
        values.parse_date,
        "string",
        {
            "2024-01-05": JANUARY_5,
            "2024/1/5": JANUARY_5,
            "1/5/2024": JANUARY_5,
            "01-05-2024": JANUARY_5,
            "  2024-1-05  ": JANUARY_5,
            "2024-01-05Tanything\nat all": JANUARY_5,
            "1/5/2024 10:00\nam": JANUARY_5,
            "9999-12-31": OPEN_END,
            "12/31/9999": OPEN_END,
            "9999-12-31 00:00:00.000": OPEN_END,
            "1900-01-01": date(1900, 1, 1),
            None: None,
            "": None,
            "junk": None,
            "2024": None,
            "2024-01": None,
            "2024-02-30": None,
            "1899-12-31": None,
            "20244-01-05": None,
            "2024-01/05": None,
            "1/5-2024": None,
            "2024-01-05\n": None,
            "\t2024-01-05": None,
        },
    ),
    "times": (
        values.parse_time,
        "string",
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            " 2024-01-05T10:11:12.999+0000": datetime(2024, 1, 5, 10, 11, 12),
            "2024-01-05": None,
            "2024-01-05 24:00:00": None,
            "2024-01-05 10:11:60": None,
            "2024-1-5 10:11:12": None,
        },
    ),
    "flags": (
        values.parse_flag,
        "string",
        {
            "True": True,
            " tRuE ": True,
            "1": True,
            "FALSE": False,
            "0": False,
            "yes": None,
            "t": None,
            "": None,
        },
    ),
    "money": (
        values.parse_money,
        "double",
        {
            1.005: Decimal("1.01"),
            0.1 + 0.2: Decimal("0.30"),
            -0.125: Decimal("-0.13"),
            1e16: None,
            INFINITY: None,
            NAN: None,
        },
    ),
    "numbers": (values.finite_number, "double", {1.5: 1.5, -INFINITY: None, NAN: None}),
    "text": (values.clean_text, "string", {"": None, " ": " ", " Zoë ": " Zoë "}),
    "local times": (
        instants.local_time,
        "bigint",
        {
            1704085199999: datetime(2023, 12, 31, 23, 59, 59),
            1704085200000: datetime(2024, 1, 1),
            1710053999000: datetime(2024, 3, 10, 1, 59, 59),
            1710054000000: datetime(2024, 3, 10, 3),
            1730611800000: datetime(2024, 11, 3, 1, 30),
            1730615400000: datetime(2024, 11, 3, 1, 30),
            -1: datetime(1969, 12, 31, 18, 59, 59),
            2**63 - 1: None,
            -(2**63): None,
        },
    ),
    "UTC times": (
        instants.from_epoch_ms,
        "bigint",
        {1704085199123: datetime(2024, 1, 1, 4, 59, 59, 123000)},
    ),
    "UTC dates": (
        instants.epoch_ms_to_date,
        "bigint",
        {1704067200000: date(2024, 1, 1), -1: date(1969, 12, 31)},
    ),
    "run dates": (
        instants.run_date_of,
        "bigint",
        {
            1704085199999: date(2024, 1, 1),
            1704085200000: date(2024, 1, 2),
        },
    ),
    "instants": (
        instants.earliest_instant,
        "timestamp_ntz",
        {datetime(2024, 11, 3, 1, 30): 1730611800000},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("form", PARSER_CASES)
def test_parsers_are_independent_of_ansi_mode_and_time_zone(spark, form, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set(
        "spark.sql.session.timeZone",
        "Asia/Kathmandu" if ansi == "true" else "America/Los_Angeles",
    )
    parser, input_type, cases = PARSER_CASES[form]
    parsed_rows = (
        make_df(session, [(raw,) for raw in cases], f"raw {input_type}")
        .select(parser("raw"))
        .collect()
    )
    assert [row[0] for row in parsed_rows] == list(cases.values())


def test_strict_date_parsing_raises_only_on_malformed_input(spark):
    def parse(*texts):
        df = make_df(spark, [(text,) for text in texts], "opened string")
        return [
            row[0]
            for row in df.select(values.parse_date("opened", strict=True)).collect()
        ]

    assert parse("1/5/2024", " ", None) == [JANUARY_5, None, None]
    with pytest.raises(Exception, match="unreadable opened: TBD"):
        parse("TBD")


def test_daily_windows_are_contiguous():
    assert instants.window_bounds(date(2024, 1, 2)) == (1704085200000, 1704171600000)
    assert instants.window_bounds(date(2024, 1, 1))[1] == 1704085200000


def test_inventory_rules(spark):
    jobs = [
        ("Open", "Nurse", "Acme", "RPO", True),
        (None, None, None, "internal RECRUITMENT", True),
        ("Closed ", "Nurse", "Acme", "RPO", True),
        ("on hold", "Nurse", "Acme", "RPO", False),
        ("Open", "Sales FUNNEL", "Acme", "RPO", False),
        ("Open", "Nurse", "Contest Ltd", "RPO", False),
        ("Open", "Nurse", "The 100% Firm", "RPO", False),
        ("Open", "Nurse", "The 1000 Firm", "RPO", True),
        ("Open", "Nurse", "Acme", "RPO ", False),
        ("Open", "Nurse", "Acme", None, False),
    ]
    schema = "status string, name string, company_name string, record_type_name string, counted boolean"
    passes_rules = inventory_rules(own_name="100% firm").passed()
    assert (
        make_df(spark, jobs, schema)
        .filter(~passes_rules.eqNullSafe(F.col("counted")))
        .collect()
        == []
    )


def test_normalizes_missing_values_and_widens_integers(spark):
    df = make_df(
        spark, [("", NAN, 1), (None, 2.5, None)], "note string, fte double, offers int"
    )
    assert normalize_missing(df).collect() == [(None, None, 1), (None, 2.5, None)]
    assert [row.note for row in normalize_missing(df, ["note"], text="").collect()] == [
        "",
        "",
    ]
    assert widen_numerics(df).dtypes == [
        ("note", "string"),
        ("fte", "double"),
        ("offers", "double"),
    ]


def test_entity_schemas_match_sample_data(spark, data_root):
    source = Landing(spark, f"{data_root}/sf0.001")
    for entity in ENTITIES:
        extract_df = spark.read.parquet(source.extract_path(entity))
        records_df = (
            extract_df.selectExpr("inline(records)")
            if "records" in extract_df.columns
            else extract_df
        )
        assert (
            dict(records_df.drop("attributes", "extract_date").dtypes)
            == entity.source_types
        )
    for entity in VERSIONED:
        declared_types = {
            name: form.raw_type for name, form in entity.stored_forms.items()
        }
        assert dict(source.dump(entity).drop("row_no").dtypes) == declared_types
