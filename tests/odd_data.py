"""Generate a small dataset combining data quality edge cases. All values are synthetic, many deliberately invalid."""

import random
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from hireledger.entities import ENTITIES, SUBMITTALS, VERSIONED, Entity, Field, spec
from hireledger.functions.instants import epoch_ms
from tests.builders import DataFolder, day, page

NAN, INFINITY = float("nan"), float("inf")

IDS = [
    "",
    "a",
    "A",
    "a ",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "i",
    "é",
    "～",
    "\U0001f600",
]
FOREIGN_KEY_VALUES = [*IDS, *IDS, None, None, "nobody", "a", "a", "a"]

TIMESTAMPS_MS = [
    -1,
    epoch_ms(date(2021, 1, 1)) - 1,
    epoch_ms(date(2021, 1, 1)),
    epoch_ms(date(2024, 1, 1), 5),
    epoch_ms(date(2024, 11, 3), 5) + 1_800_999,
    epoch_ms(date(2024, 11, 3), 6) + 1_800_000,
    epoch_ms(date(2025, 6, 30), 12),
    epoch_ms(day(-1), 5),
    epoch_ms(day(0), 5),
    epoch_ms(date(2031, 5, 5)),
]

VALUES_BY_FORM = {
    spec.TEXT: [
        None,
        "",
        " ",
        "x",
        "X",
        " x ",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf\r",
        "\\N",
        '""',
        "naïve\t☃",
    ],
    spec.FLAG: [None, True, False],
    spec.COUNT: [None, 0, 3, -7],
    spec.NUMBER: [None, NAN, INFINITY, 0.0, 0.25, 3.0, -1.5],
    spec.MONEY: [None, NAN, -INFINITY, 1e17, 0.1 + 0.2, 1.005, 2.675, -0.125, 100.0],
    spec.DATE_TEXT: [
        *(
            None,
            "",
            "  ",
            "2019-12-31",
            "2020/1/1",
            " 1/2/2020 ",
            "12-31-2022",
            "2023-01-01T09:00",
        ),
        *(
            "2025-06-30 00:00:00.000",
            "2025-10-29",
            "2024-02-30",
            "1899-12-31",
            "2024",
            "2024-1/5",
            "soon",
        ),
    ],
    spec.TIME_TEXT: [
        None,
        "",
        "2024-03-10T02:30:00.999Z",
        " 2024-01-05 10:11:12 ",
        "2024-01-05 24:00:00",
        "never",
    ],
}

VALUES_BY_NAME = {
    "status": ["Open", "Open", "open", "CLOSED", "Closed ", "On Hold", None],
    "record_type_name": ["RPO", "RPO", "rpo", "Retained", "Retained ", None],
    "company_name": ["Acme", "Acme", "Acme", "Contest Ltd", "OWNCO East", None],
    "name": ["Nurse", "Nurse", "Nurse", "Sales FUNNEL", None, ""],
    "stage": ["Application", "Interview", "Offer", "Placed", "offer", None],
    "email": [
        None,
        "none",
        *(f"p{n}@example.com" for n in range(9)),
        " P1@Example.com ",
    ],
    "mobile_phone": [
        None,
        "555",
        "555-010-0001",
        "(555) 0100001",
        *(f"555010001{n}" for n in range(9)),
    ],
    "is_deleted": [False, False, False, False, True],
    "open_date": [
        "2024-03-01",
        "3/1/2024",
        "2019-05-05",
        "2025-12-01",
        None,
        None,
        "TBD",
    ],
    "targeted_billing_date": [None] * 9 + ["13/13/2025"],
}
FOREIGN_KEY_COLUMNS = """
    job job_id company company_id owner_id manager_id primary_job fee_tier billing_term recruiter_credit candidate
""".split()

START_DATES = [
    "2022-12-25",
    "3/6/2023",
    "2024-06-01",
    "2024-12-31",
    "2025-01-01",
    "2025/6/30",
    "2025-07-01",
]
EDGE_CASE_START_DATES = [None, "NaT", str(day(0)), str(day(2))]
END_DATES = [
    "2024-05-31",
    "2024-12-30",
    "2024-12-31",
    "2025-06-29",
    "2025-06-30",
    "2025-10-27",
    "2030-01-01",
    "",
    None,
]
OPEN_END_DATES = ["9999-12-31", "12/31/9999", "9999-12-31 00:00:00.000"]

LOG_FILES = ["a.log", "b c+%20.log", "sub/a.log", "a.LOG", "a.txt"]
LOG_MESSAGES = [
    "Starting Script.",
    "Starting Script.",
    "Run finished.",
    "",
    "Atribute gone",
    "WARNING 2025-10-28",
]
OTHER_LINES = [
    *("", "  at somewhere", "WARNING 2025-10-28 no time", "ends in a return\r"),
    *(
        "ERROR 2025-02-30 10:00:00,000 no such day",
        "INFO  2025-10-28 10:00:00,000 Starting Script.",
    ),
]


def _random_value(rng: random.Random, field: Field):
    if field.name in FOREIGN_KEY_COLUMNS:
        return rng.choice(FOREIGN_KEY_VALUES)
    return rng.choice(
        VALUES_BY_NAME.get(field.name)
        or VALUES_BY_FORM.get(field.form)
        or TIMESTAMPS_MS
    )


def _generate_states(rng: random.Random, entity: Entity, key: str | None) -> list[dict]:
    """Generate raw states of one record that differ in only a few fields, so duplicate rows are common."""
    base = {field.source: _random_value(rng, field) for field in entity.fields} | {
        "isactive": True
    }
    priority_fields = [
        field
        for field in entity.fields
        if field.name in (*VALUES_BY_NAME, *FOREIGN_KEY_COLUMNS)
    ] or entity.fields
    edits = [
        [],
        [rng.choice(priority_fields)],
        [rng.choice(priority_fields), *rng.sample(entity.fields, 2)],
    ]
    return [
        base
        | {field.source: _random_value(rng, field) for field in fields}
        | {"id": key}
        for fields in edits
    ]


def _to_stored_value(rng: random.Random, field: Field, value):
    """Convert a raw value to its representation in a history dump."""
    if value is None:
        return None
    if field.form is spec.FLAG:
        return rng.choice(
            [str(value), str(int(value)), f" {value} ".upper()] * 9 + ["yes"]
        )
    if field.form.raw_type == "bigint" and field.form is not spec.COUNT:
        zone = (
            timezone.utc
            if field.form is spec.UTC_DATE
            else ZoneInfo("America/New_York")
        )
        return datetime.fromtimestamp(value // 1000, zone).strftime("%Y-%m-%d %H:%M:%S")
    return value


def _generate_extract_rows(rng: random.Random, states: list[dict]) -> list[dict]:
    """Generate one record's extract rows. Rows with the same extract date and modified time are exact duplicates."""
    rows = {}
    for _ in range(rng.choice([0, 1, 2, 4, 9, 9])):
        offset = rng.choice([-1, 0, 0, 0, 0, 1, 1, 2, 5])
        in_window = epoch_ms(day(offset), rng.choice([-19, 0, 1]))
        modified_at = rng.choice(
            [in_window] * 4
            + [epoch_ms(day(offset), 5), epoch_ms(day(1)), *TIMESTAMPS_MS[3:6]]
        )
        rows[offset, modified_at] = rng.choice(states) | {
            "extract_date": day(offset),
            "lastmodifieddate": modified_at,
        }
    return [row for row in rows.values() for _ in range(rng.choice([1, 1, 2]))]


def _generate_versions(
    rng: random.Random, entity: Entity, states: list[dict]
) -> list[dict]:
    end_dates = rng.choices(END_DATES, k=rng.choice([0, 1, 3, 12])) + rng.choices(
        OPEN_END_DATES, k=rng.choice([0, 1, 1, 1, 3])
    )
    versions = []
    for end_date in end_dates:
        state = rng.choice(states)
        row = {
            field.name: _to_stored_value(rng, field, state[field.source])
            for field in entity.fields
        }
        versions.append(
            row
            | {
                "effective_date": rng.choice(START_DATES * 2 + EDGE_CASE_START_DATES),
                "end_date": end_date,
            }
        )
    return versions


def _generate_pages(rng: random.Random) -> list[dict]:
    records = [
        None,
        *(
            state
            for key in [None, *IDS]
            for state in _generate_states(rng, SUBMITTALS, key)
        ),
    ]
    return [
        page(
            rng.choice(
                [None, [], *(rng.choices(records, k=size) for size in (2, 4, 9))]
            ),
            response_id=rng.randint(1, 8),
            page_no=rng.randint(1, 2),
            total_size=rng.choice([None, 2, 4, 9]),
            done=rng.choice([None, True, False]),
        )
        for _ in range(25)
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple[str, int, str]]:
    lines = []
    for file_path in LOG_FILES:
        for line_no in rng.sample(range(1, 50), 40):
            level = rng.choice(
                ["DEBUG", "INFO", "WARNING", "WARNING", "ERROR", "CRITICAL"]
            )
            timestamp = f"{day(rng.choice([-9, -8, -4, 0, 0, 3]))} {rng.randint(10, 23)}:59:59,{rng.randint(100, 999)}"
            entry = f"{level} {timestamp} {rng.choice(LOG_MESSAGES)}"
            lines += [
                (file_path, line_no, rng.choice([entry, rng.choice(OTHER_LINES)]))
            ] * rng.choice([1, 1, 2])
    return lines


def write_edge_case_tables(folder: DataFolder, seed: int) -> None:
    rng = random.Random(seed)

    def shuffled(rows: list) -> list:
        return rng.sample(rows, len(rows))

    for entity in ENTITIES:
        records = [_generate_states(rng, entity, key) for key in IDS]
        if entity == SUBMITTALS:
            folder.land(entity, *_generate_pages(rng))
        elif entity.dated:
            folder.land(
                entity,
                *shuffled(
                    [
                        row
                        for states in records
                        for row in _generate_extract_rows(rng, states)
                    ]
                ),
            )
        else:
            folder.land(entity, *(states[0] for states in records))
        if entity in VERSIONED:
            folder.dump(
                entity,
                *shuffled(
                    [
                        row
                        for states in records
                        for row in _generate_versions(rng, entity, states)
                    ]
                ),
            )
    folder.ship(*shuffled(_generate_log_lines(rng)))


def write_empty_tables(folder: DataFolder) -> None:
    for entity in ENTITIES:
        folder.land(entity)
    for entity in VERSIONED:
        folder.dump(entity)
    folder.ship()
