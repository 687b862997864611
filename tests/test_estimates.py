"""Test approximate aggregates against exact results, and evaluate models on held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from hireledger.plans.expected import expand_sql
from hireledger.plans.logs.templates import mine_message_templates
from hireledger.plans.models import predictions, queries
from tests.builders import DAY, OPEN_END, day, make_df
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_tables

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["sample", "odd"])
def any_data(request, data_dir, folder):
    write_edge_case_tables(folder, seed=4)
    return data_dir if request.param == "sample" else str(folder.path)


def run_exact_query(statement, data_dir):
    return run_sql(expand_sql(statement), data_dir)[1]


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - exact) <= max(0.04 * exact, 2)
        for key, exact in exact_counts.items()
    )


def test_candidate_reach(spark, any_data):
    exact_counts = run_exact_query(
        """SELECT company_name, coalesce(year(created_date)::VARCHAR, 'all'), count(DISTINCT candidate)
        FROM all_submittals WHERE company_name IS NOT NULL AND candidate IS NOT NULL AND created_date IS NOT NULL
        GROUP BY company_name, ROLLUP (year(created_date))""",
        any_data,
    )
    estimates = queries.approx_candidate_reach(spark, any_data).collect()
    assert_close_counts(
        {row[:2]: row[2] for row in estimates},
        {row[:2]: row[2] for row in exact_counts},
    )


def test_rolling_changed_jobs(spark, any_data):
    exact_counts = run_exact_query(
        """SELECT day::DATE, count(job_id), count(DISTINCT job_id)
        FROM generate_series(DATE '2023-03-06', $today - 1, INTERVAL 1 DAY) days(day)
        LEFT JOIN jobs_history ON effective_date BETWEEN day::DATE - 29 AND day::DATE GROUP BY day""",
        any_data,
    )
    estimates = queries.approx_changed_jobs_rolling(spark, any_data).collect()
    assert_close_counts(
        {row[:2]: row[2] for row in estimates},
        {row[:2]: row[2] for row in exact_counts},
    )


def test_stage_day_quantiles(spark, any_data):
    days_by_stage = dict(
        run_exact_query(
            """SELECT stage, list_sort(list(number_of_days_in_stage)) FROM all_submittals
            WHERE stage IS NOT NULL AND number_of_days_in_stage IS NOT NULL GROUP BY stage""",
            any_data,
        )
    )
    rows = queries.approx_stage_days_quantiles(spark, any_data).collect()
    assert {row.stage: row.n for row in rows} == {
        stage: len(days) for stage, days in days_by_stage.items()
    }
    for stage, n, *estimates in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(days_by_stage[stage], value) / n <= quantile + 0.001
            assert bisect_right(days_by_stage[stage], value) / n >= quantile - 0.001


def test_falloff_model_meets_holdout_auc_threshold(spark, data_dir):
    rows = queries.placement_falloff_model(spark, data_dir).collect()
    holdout_sql = "SELECT placement_id, falloff FROM placements_source WHERE NOT is_deleted AND year(created_date_dt) > 2024"
    assert_same_rows([row[:2] for row in rows], run_exact_query(holdout_sql, data_dir))
    negative_scores = sorted(row.probability for row in rows if row.falloff is False)
    auc = statistics.mean(
        bisect_left(negative_scores, row.probability) / len(negative_scores)
        for row in rows
        if row.falloff
    )
    assert auc >= 0.68


def test_days_to_close_model_beats_median_baseline(spark, data_dir):
    jobs = run_exact_query(
        """SELECT job_id, IF(closed_date >= open_date, closed_date - open_date, NULL) AS days,
            days IS NOT NULL AND closed_date < DATE '2025-01-01'
        FROM jobs_source WHERE NOT is_deleted AND open_date IS NOT NULL""",
        data_dir,
    )
    rows = queries.days_to_close_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, days) for key, days, is_training in jobs if not is_training],
    )
    median = statistics.median(days for _, days, is_training in jobs if is_training)
    closed_jobs = [row for row in rows if row.actual_days is not None]
    error = sum(abs(row.predicted_days - row.actual_days) for row in closed_jobs)
    assert error <= 0.8 * sum(abs(median - row.actual_days) for row in closed_jobs)


def test_forecast_reports_correct_actuals(spark, any_data):
    counts = run_exact_query(
        """SELECT lower(record_type_name), day, count(*) FROM jobs_days
        WHERE day >= DATE '2025-09-30' AND $in_inventory GROUP BY ALL""",
        any_data,
    )
    rows = queries.open_inventory_forecast(spark, any_data).collect()
    assert len(rows) == 6 * 28 and all(0 <= row.forecast < math.inf for row in rows)
    assert_same_rows([row[:3] for row in rows if row.actual], counts)


def test_forecast_error_is_within_tolerance(spark, data_dir):
    rows = queries.open_inventory_forecast(spark, data_dir).collect()
    assert sum(abs(row.forecast - row.actual) for row in rows) <= 0.15 * sum(
        row.actual for row in rows
    )


def test_holdout_labels_do_not_leak_into_falloff_scores(spark):
    schema = """placement_id string, created_date_dt date, falloff boolean, salary decimal(18,2),
        salary_offered decimal(18,2), offer_accept_to_billing_date double, affiliate_vendor string, flsa string,
        record_type string, gross_fee_percentage double"""
    rng = random.Random(1)
    historical_rows = [
        (
            f"p{n}",
            date(2024, 1, 1),
            rng.random() < n / 80,
            100,
            90,
            n,
            None,
            "Exempt",
            "a",
            20,
        )
        for n in range(80)
    ]
    features = [
        (0, -5, 1e300, "v", "unseen", "z", -1e300),
        (None,) * 7,
        (100, 90, 1, None, "Exempt", "a", 20),
    ]

    def score_holdout(label, training_rows):
        holdout_rows = [
            (str(i), CUTOFF, label, *values) for i, values in enumerate(features)
        ]
        rows = predictions.score_falloff(
            make_df(spark, training_rows + holdout_rows, schema), CUTOFF
        ).collect()
        return [row.probability for row in sorted(rows)]

    scores = score_holdout(True, historical_rows)
    assert scores == pytest.approx(score_holdout(False, historical_rows), abs=1e-6)
    assert 0 < scores[2] < scores[1] < scores[0] <= 1
    assert score_holdout(True, historical_rows[:1]) == [1 / 3] * 3


def test_holdout_close_dates_do_not_leak_into_predictions(spark):
    schema = """job_id string, open_date date, closed_date date, salary_low decimal(18,2), job_family string,
        level string, record_type_name string, industry string, regional_area string"""
    open_date = date(2024, 1, 1)
    training_rows = [
        (f"j{n}", open_date, open_date + timedelta(days), 10, family, *[None] * 4)
        for n in range(20)
        for family, days in (("Legal", 80), ("Care", 20))
    ]

    def predict_holdout(closed_date):
        holdout_rows = [
            (str(family), CUTOFF, closed_date, 10, family, *[None] * 4)
            for family in ("Care", "legal ", None)
        ]
        rows = predictions.predict_days_to_close(
            make_df(spark, training_rows + holdout_rows, schema), CUTOFF
        ).collect()
        return {row.job_id: row.predicted_days for row in rows}

    assert predict_holdout(OPEN_END) == pytest.approx(
        {"Care": 20, "legal ": 80, "None": 40}, rel=0.05
    )
    assert predict_holdout(open_date) == pytest.approx(predict_holdout(OPEN_END))


def test_forecast_ignores_data_after_cutoff(spark):
    schema = """row_no bigint, job_id string, record_type_name string, status string, name string,
        company_name string, effective_date date, end_date date"""
    start_dates = [day(-400)] * 3 + [day(1)] * 50
    history_df = make_df(
        spark,
        [
            (n, str(n), "RPO", None, None, None, start, OPEN_END)
            for n, start in enumerate(start_dates)
        ],
        schema,
    )
    forecast_df = predictions.forecast_inventory(history_df, day(-400), DAY, 2).filter(
        "record_type = 'rpo'"
    )
    assert_same_rows(forecast_df, [("rpo", day(1), 53, 3.0), ("rpo", day(2), 53, 3.0)])


def test_template_mining_flags_only_unseen_warnings_and_errors_as_new(strained):
    # Synthetic log entries.
    entries = [
        *(
            (day(-3), "WARNING", f'Value "{name} x" is too long for {name}')
            for name in ("CITY", "NAME", "TITLE")
        ),
        (DAY, "WARNING", 'Value "" is too long for  EMAIL'),
        (day(-3), "INFO", "Job j01 has 12 changes"),
        (DAY, "ERROR", "Job j77 has 3 changes"),
        (DAY, "WARNING", "Disk is nearly full"),
        (DAY, "INFO", "Disk is nearly empty"),
        (DAY, "INFO", ""),
        (day(-3), "WARNING", "Skipped j1"),
        (DAY, "WARNING", "Skipped" + " j2," * 20_000),
    ]
    lines = [
        ("a.log", n, f"{level} {log_date} 06:00:00,000 {text}")
        for n, (log_date, level, text) in enumerate(entries)
    ]
    logs_df = make_df(
        strained,
        [*lines, *lines, ("a.log", 99, "no entry")],
        "file_path string, line_no int, line string",
    )
    assert_same_rows(
        mine_message_templates(logs_df, new_since=DAY).select(
            "level", "template", "entries", "is_new"
        ),
        [
            ("WARNING", "Value <*> is too long for <*>", 4, False),
            ("INFO", "Job <*> has <*> changes", 1, False),
            ("ERROR", "Job <*> has <*> changes", 1, True),
            ("WARNING", "Disk is nearly full", 1, True),
            ("INFO", "Disk is nearly empty", 1, False),
            ("INFO", "", 1, False),
            ("WARNING", "Skipped <*>", 2, False),
        ],
    )
