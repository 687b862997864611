"""DuckDB reference SQL for the expected query results, used to test the queries against a second engine.

Each query's reference SQL is a ``.sql`` file of the same name next to its module. It may use the views and
``$snippets`` defined here. These favour clarity over performance (a row per day, correlated subqueries), and share
only the entity declarations with the Spark code.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

from hireledger.entities import ENTITIES, SUBMITTALS, VERSIONED, Entity, spec
from hireledger.plans.defaults import get_listing_columns

_YEAR = r"(19|[2-9]\d)\d\d"
_DATE_PATTERN = (
    rf"{_YEAR}-\d\d?-\d\d?|{_YEAR}/\d\d?/\d\d?|\d\d?-\d\d?-{_YEAR}|\d\d?/\d\d?/{_YEAR}"
)
_DATE_PREFIX_SQL = "regexp_extract(trim({0}, ' '), '^[^ T]*')"
_UTC = "make_timestamp({0} * 1000)"
_EASTERN = (
    f"date_trunc('second', timezone('America/New_York', timezone('UTC', {_UTC})))"
)

READ_FORM_SQL = {
    spec.ID: "{0}",
    spec.FLAG: "{0}",
    spec.TEXT: "nullif({0}, '')",
    spec.COUNT: "{0}::DOUBLE",
    spec.NUMBER: "CASE WHEN isfinite({0}) THEN {0} END",
    spec.MONEY: "try_cast({0}::VARCHAR AS DECIMAL(18, 2))",
    spec.FLAG_TEXT: """CASE WHEN lower(trim({0}, ' ')) IN ('true', '1') THEN true
        WHEN lower(trim({0}, ' ')) IN ('false', '0') THEN false END""",
    spec.DATE_TEXT: f"""CASE WHEN regexp_full_match({_DATE_PREFIX_SQL}, '{_DATE_PATTERN}')
        THEN try_strptime({_DATE_PREFIX_SQL}, ['%Y-%m-%d', '%Y/%m/%d', '%m-%d-%Y', '%m/%d/%Y'])::DATE END""",
    spec.TIME_TEXT: rf"""CASE WHEN regexp_matches({{0}}, '^ *{_YEAR}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(left(trim({{0}}, ' '), 19) AS TIMESTAMP) END""",
    spec.UTC_TIME: _UTC,
    spec.UTC_DATE: f"{_UTC}::DATE",
    spec.LOCAL_TIME: _EASTERN,
    spec.LOCAL_DATE: f"{_EASTERN}::DATE",
}

SNIPPETS_SQL = {
    "today": "DATE '2025-10-28'",
    "open_end": "DATE '9999-12-31'",
    "retained": "(closed_date IS NULL OR closed_date >= DATE '2020-01-01')",
    "in_inventory": """coalesce(
        lower(coalesce(status, '')) NOT IN ('closed', 'on hold', 'hold')
        AND coalesce(name, '') NOT ILIKE '%funnel%'
        AND NOT regexp_matches(lower(coalesce(company_name, '')), 'test|training|ownco')
        AND lower(record_type_name)
            IN ('rpo', 'hrpo', 'permanent', 'consulting', 'retained', 'internal recruitment'),
        false)""",
}

_LATEST = "QUALIFY row_number() OVER (PARTITION BY {key}, day ORDER BY modified_ms DESC, extract_date DESC) = 1"

_TYPED_ROWS = """
    SELECT {typed}, createddate AS created_ms, lastmodifieddate AS modified_ms, extract_date,
        (make_timestamp(createddate * 1000) + INTERVAL 19 HOUR)::DATE AS created_run,
        (make_timestamp(lastmodifieddate * 1000) + INTERVAL 19 HOUR)::DATE AS modified_run,
        {unreadable} AS unreadable"""

# Views over a dated extract. ``day`` is the date on which a row would be merged.
EXTRACT_VIEWS_SQL = {
    "{name}_rows": f"{_TYPED_ROWS} FROM crm_{{name}} raw",
    "{name}_feed": f"""
        SELECT * FROM ({_TYPED_ROWS}, extract_date AS day, delivered_on FROM feed_{{name}} raw)
        WHERE day IN (created_run, modified_run)
        QUALIFY row_number() OVER (PARTITION BY {{key}}, day ORDER BY modified_ms DESC, delivered_on DESC) = 1""",
    "{name}_source": f"SELECT * FROM (SELECT *, $today AS day FROM {{name}}_rows) {_LATEST}",
    "{name}_today": f"""
        SELECT * FROM (SELECT *, $today AS day FROM {{name}}_rows) WHERE extract_date <= day {_LATEST}""",
    "{name}_batches": f"""
        SELECT * FROM (SELECT *, extract_date AS day FROM {{name}}_rows)
        WHERE day IN (created_run, modified_run) {_LATEST}""",
    "{name}_batch": "SELECT * FROM {name}_batches WHERE day = $today",
    "{name}_saves": f"SELECT * FROM (SELECT *, greatest(modified_run, $today) AS day FROM {{name}}_rows) {_LATEST}",
}

HISTORY_VIEWS_SQL = {
    "{name}_history": "SELECT row_no, {stored} FROM wh_{name} raw",
    "{name}_cells": "SELECT row_no, unnest([{cells}], recursive := true) FROM wh_{name} raw",
    "{name}_open": "SELECT * FROM {name}_history WHERE end_date = $open_end",
    "{name}_current": """
        SELECT * FROM {name}_open
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY effective_date DESC NULLS LAST, row_no DESC) = 1""",
    "{name}_days": """
        SELECT day, {name}_history.*
        FROM (
            SELECT day, arg_max(row_no, (effective_date, row_no)) AS row_no
            FROM (
                SELECT {key}, row_no, effective_date, unnest(
                    generate_series(effective_date, least(end_date, $today - 1), INTERVAL 1 DAY))::DATE AS day
                FROM {name}_history WHERE end_date IS NOT NULL)
            GROUP BY {key}, day)
        JOIN {name}_history USING (row_no)""",
    "{name}_repairs": """
        SELECT * FROM {name}_today s
        WHERE (SELECT count(*) FROM {name}_open o WHERE o.{key} = s.{key}) != 1
            AND (created_run BETWEEN DATE '2024-01-02' AND $today
                OR modified_run BETWEEN DATE '2024-01-02' AND $today)""",
}

# Results of merging one of the views above: each row's change type, and the resulting history.
MERGE_VIEWS_SQL = {
    "{name}_{batch}_checked": """
        SELECT b.*, {batch_values} AS tracked,
            (SELECT count(*) FROM {name}_open o WHERE o.{key} = b.{key}) AS open_versions,
            EXISTS (FROM {name}_open o WHERE o.{key} = b.{key} AND o.effective_date > b.day)
                OR unreadable AS rejected,
            EXISTS (FROM {name}_open o WHERE o.{key} = b.{key}
                AND {open_values} IS NOT DISTINCT FROM {batch_values}) AS equals_stored
        FROM {name}_{batch} b""",
    "{name}_{batch}_verdicts": """
        SELECT *, CASE
            WHEN rejected THEN 'rejected'
            WHEN lag(day) OVER days IS NOT NULL
                THEN IF({compared} AND lag(tracked) OVER days IS NOT DISTINCT FROM tracked, 'unchanged', 'changed')
            WHEN open_versions = 0 THEN 'new'
            ELSE IF({compared} AND open_versions = 1 AND equals_stored, 'unchanged', 'changed') END AS change_type
        FROM {name}_{batch}_checked WINDOW days AS (PARTITION BY {key}, rejected ORDER BY day)""",
    "{name}_{batch}_added": """
        SELECT {columns}, day AS effective_date,
            coalesce(lead(day) OVER (PARTITION BY {key} ORDER BY day) - 1, $open_end) AS end_date
        FROM {name}_{batch}_verdicts WHERE change_type IN ('new', 'changed')""",
    "{name}_{batch}_merged": """
        SELECT {columns}, effective_date, IF(end_date = $open_end AND day IS NOT NULL, day - 1, end_date) AS end_date
        FROM {name}_history
        LEFT JOIN (SELECT {key}, min(effective_date) AS day FROM {name}_{batch}_added GROUP BY ALL) USING ({key})
        WHERE NOT coalesce(end_date = $open_end AND effective_date = day, false)
        UNION ALL SELECT * FROM {name}_{batch}_added""",
}

PAGE_RECORDS_SQL = """
    SELECT response_id, page_no, unnest(records) AS raw, generate_subscripts(records, 1)::INT AS record_no
    FROM crm_submittal_pages"""

PARSED_LINES_SQL = r"""
    SELECT file_path, line_no, line, logged_at,
        CASE WHEN logged_at IS NOT NULL THEN part.level END AS level,
        CASE WHEN logged_at IS NOT NULL THEN coalesce(part.message, '') END AS message
    FROM (
        SELECT *, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at
        FROM (
            SELECT DISTINCT *, regexp_extract(
                line, '(?s)^(DEBUG|INFO|WARNING|ERROR|CRITICAL) (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})(?: (.*))?\z',
                ['level', 'stamp', 'message']) AS part
            FROM log_lines))"""


def _read_column_sql(column: str, fmt: spec.Form) -> str:
    return READ_FORM_SQL[fmt].format(f'raw."{column}"')


def _classify_cell_sql(column: str, fmt: spec.Form) -> str:
    column_ref = f'raw."{column}"'
    is_blank = (
        f"trim({column_ref}, ' ') = ''"
        if fmt.raw_type == "string"
        else f"isnan({column_ref})"
    )
    return f"""CASE WHEN {column_ref} IS NULL THEN 'null' WHEN {is_blank} THEN 'blank'
        WHEN ({_read_column_sql(column, fmt)}) IS NULL THEN 'unreadable' ELSE 'good' END"""


def _build_entity_views(entity: Entity) -> dict[str, str]:
    select_list = ", ".join(
        f'{_read_column_sql(field.source, field.form)} AS "{field.name}"'
        for field in entity.fields
    )
    if entity == SUBMITTALS:
        return {
            "all_submittals": f"SELECT DISTINCT {select_list} FROM page_records WHERE raw.id IS NOT NULL"
        }
    if not entity.dated:
        return {
            f"{entity.name}_source": f"SELECT {select_list} FROM crm_{entity.name} raw"
        }
    unparseable_exprs = [
        f"{_classify_cell_sql(field.source, field.form)} = 'unreadable'"
        for field in entity.fields
        if field.strict
    ]
    stored_formats = entity.stored_forms.items()
    template_params = {
        "name": entity.name,
        "key": entity.key,
        "typed": select_list,
        "unreadable": " OR ".join(["false", *unparseable_exprs]),
        "columns": ", ".join(f'"{name}"' for name in entity.columns),
        "stored": ", ".join(
            f'{_read_column_sql(name, fmt)} AS "{name}"' for name, fmt in stored_formats
        ),
        "cells": ", ".join(
            f"{{column_name: '{name}', class: {_classify_cell_sql(name, fmt)}}}"
            for name, fmt in stored_formats
        ),
        "batch_values": "struct_pack({})".format(
            ", ".join(f'b."{name}"' for name in entity.tracked)
        ),
        "open_values": "struct_pack({})".format(
            ", ".join(f'o."{name}"' for name in entity.tracked)
        ),
        "compared": entity.compared,
    }
    view_groups = [(EXTRACT_VIEWS_SQL, template_params)]
    if entity in VERSIONED:
        batch_views = ("batch", "batches", "feed", "today", "saves", "repairs")
        merge_groups = [
            (MERGE_VIEWS_SQL, template_params | {"batch": view}) for view in batch_views
        ]
        view_groups += [(HISTORY_VIEWS_SQL, template_params), *merge_groups]
    return {
        name.format(**params): sql.format(**params)
        for views, params in view_groups
        for name, sql in views.items()
    }


def _build_entity_snippets(entity: Entity) -> dict[str, str]:
    """Build SQL snippets for the entity's column lists and a column diff of rows aliased ``old`` and ``new``."""
    column_list = ", ".join(f'"{name}"' for name in get_listing_columns(entity))
    diff_structs = ", ".join(
        f"""{{column_name: '{name}', old_value: old."{name}"::VARCHAR, new_value: new."{name}"::VARCHAR}}"""
        for name in sorted(entity.tracked)
    )
    return {
        f"{entity.name}_columns": column_list,
        f"{entity.name}_listing": f"{column_list}, effective_date, end_date::VARCHAR AS end_date",
        f"{entity.name}_differences": f"[c FOR c IN [{diff_structs}] IF c.old_value IS DISTINCT FROM c.new_value]",
    }


def expand_sql(statement: str) -> str:
    """Substitute a statement's snippets and prepend the views it depends on as CTEs."""
    views = {"page_records": PAGE_RECORDS_SQL, "parsed_lines": PARSED_LINES_SQL}
    snippets = dict(SNIPPETS_SQL)
    for entity in ENTITIES:
        views |= _build_entity_views(entity)
        snippets |= _build_entity_snippets(entity)
    referenced_names = set(re.findall(r"\w+", statement))
    ctes = []
    for name, sql in reversed(views.items()):
        if name in referenced_names:
            referenced_names.update(re.findall(r"\w+", sql))
            ctes.insert(0, f"{name} AS ({sql})")
    with_clause = "WITH " + ",\n".join(ctes) if ctes else ""
    return Template(f"{with_clause}\nSELECT * FROM (\n{statement}\n)").substitute(
        snippets
    )


def expected_sql(query: Callable) -> str | None:
    """Return the expanded reference SQL for a query function, or ``None`` if it has no ``.sql`` file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None
