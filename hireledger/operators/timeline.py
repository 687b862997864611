"""Derive daily state from history using date ranges, without exploding them into individual days.

Time is split into slices of ``SLICE_DAYS``. Within a slice, versions that cover the same days are deduplicated
to the latest one; for a skewed key, this happens before the shuffle. A key then has at most
``SLICE_DAYS * (SLICE_DAYS + 1) / 2`` ranges per slice, regardless of its version count, so overlaps can be
resolved within a single row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireledger.functions.values import quoted, to_struct
from hireledger.operators.skew import split_by_skew, salted_join

SLICE_DAYS = 256


def _slice_index_sql(date_expr: str) -> str:
    return f"CAST(floor(unix_date({date_expr}) / {SLICE_DAYS}) AS INT)"


def _resolve_overlaps(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split each key's ``slice`` into periods ``_from`` .. ``_to`` with the latest valid ``state``, or null."""
    slice_start = f"slice * {SLICE_DAYS}"
    slice_end = f"(slice + 1) * {SLICE_DAYS} - 1"
    ranges = (
        versions.groupBy(
            key,
            "slice",
            F.expr(f"greatest(unix_date(effective_date), {slice_start}) AS low"),
            F.expr(f"least(unix_date(end_date), {slice_end}) AS high"),
        )
        .agg(
            F.max(
                F.struct("effective_date", "row_no", to_struct(columns).alias("state"))
            ).alias("version")
        )
        .groupBy(key, "slice")
        .agg(F.expr("collect_list(struct(version, low, high)) AS ranges"))
    )
    # The effective version can only change on the day a range starts or the day after one ends.
    boundaries = ranges.selectExpr(
        key,
        "slice",
        f"""transform(
            sort_array(array_union(
                array_append(ranges.low, {slice_start}),
                transform(filter(ranges.high, day -> day < {slice_end}), day -> day + 1))),
            day -> named_struct(
                'day', day,
                'state', array_max(filter(ranges, r -> r.low <= day AND day <= r.high).version).state)
        ) AS turns""",
    )
    change_points = boundaries.withColumn(
        "turns",
        F.expr(
            "filter(turns, (turn, i) -> i = 0 OR NOT turn.state <=> get(turns, i - 1).state)"
        ),
    )
    return change_points.selectExpr(
        key,
        "slice",
        f"""inline(transform(turns, (turn, i) -> named_struct(
            '_from', date_from_unix_date(turn.day),
            '_to', date_from_unix_date(coalesce(get(turns, i + 1).day - 1, {slice_end})),
            'state', turn.state)))""",
    )


def _filter_valid_ranges(history: DataFrame) -> DataFrame:
    return history.filter("effective_date <= end_date")


def _resolve_periods_until(
    history: DataFrame, key: str, columns: Sequence[str], until: date
) -> DataFrame:
    """Resolve history into disjoint periods for every slice up to the one containing ``until``."""
    last_slice = _slice_index_sql(f"least(end_date, DATE '{until}')")
    slices = F.expr(
        f"explode(sequence({_slice_index_sql('effective_date')}, {last_slice}))"
    )

    def resolve(versions: DataFrame) -> DataFrame:
        in_range = _filter_valid_ranges(versions).filter(
            F.col("effective_date") <= until
        )
        return _resolve_overlaps(in_range.withColumn("slice", slices), key, columns)

    # Non-skewed keys are repartitioned before their versions are exploded into slices, skewed keys only after being
    # reduced to at most one period per day. Downstream operations by key then need no further shuffle.
    non_skewed, skewed = split_by_skew(history, key)
    # Without an explicit partition count, AQE would coalesce partitions based on their size before the explode.
    partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return resolve(non_skewed.repartition(partitions, key)).unionByName(
        resolve(skewed).repartition(partitions, key)
    )


def _resolve_periods_for_rows(
    df: DataFrame, history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Resolve history into disjoint periods for only the keys and slices present in ``df``."""
    key_slices = df.select(key, "slice").distinct()
    overlaps = F.expr(
        f"slice >= {_slice_index_sql('effective_date')} AND slice <= {_slice_index_sql('end_date')}"
    )
    versions = salted_join(
        _filter_valid_ranges(history),
        key_slices,
        key,
        "inner",
        spread_by="row_no",
        where=overlaps,
    )
    return _resolve_overlaps(versions, key, columns)


def build_timeline(
    history: DataFrame, key: str, columns: Sequence[str], until: date
) -> DataFrame:
    """Build disjoint periods (``first_day``, ``last_day``) with the values of each key's effective version.

    The periods cover exactly the days up to ``until`` on which the key has a version, and never cross a
    ``slice`` boundary.
    """
    return (
        _resolve_periods_until(history, key, columns, until)
        .filter(f"state IS NOT NULL AND _from <= DATE '{until}'")
        .selectExpr(
            key,
            "slice",
            "_from AS first_day",
            f"least(_to, DATE '{until}') AS last_day",
            "state.*",
        )
    )


def merge_adjacent_periods(
    periods: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's disjoint periods where they are adjacent and have equal ``columns``.

    A key has at most one period per day, which bounds the window size.
    """
    key_window = Window.partitionBy(key).orderBy("first_day")
    values = to_struct([key, *columns])
    is_adjacent = F.datediff("first_day", F.lag("last_day").over(key_window)) == 1
    continues_run = is_adjacent & (F.lag(values).over(key_window) == values)
    run_start = F.max(F.when(F.col("_starts"), F.col("first_day"))).over(key_window)
    return (
        periods.withColumn("_starts", ~continues_run.eqNullSafe(True))
        .withColumns(
            {
                "first_day": run_start,
                "_ends": F.lead("_starts", default=True).over(key_window),
            }
        )
        .filter("_ends")
        .select(key, "first_day", "last_day", *columns)
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    columns: Sequence[str],
    date_expr: str,
    spread_by: str,
    name: str,
) -> DataFrame:
    """Add a struct ``name`` with ``columns`` from the version effective on each row's ``date_expr``, or null.

    The join key must be named ``key`` on both sides. Overlapping versions never duplicate rows.
    """
    with_slice = df.withColumn("slice", F.expr(_slice_index_sql(date_expr)))
    periods = _resolve_periods_for_rows(
        with_slice, history, key, columns
    ).withColumnRenamed("state", name)
    in_period = F.expr(f"_from <= {date_expr} AND {date_expr} <= _to")
    joined = salted_join(
        with_slice, periods, [key, "slice"], "left", spread_by, where=in_period
    )
    return joined.drop("slice", "_from", "_to")


def _fill_gaps(
    periods: DataFrame, key: str, columns: Sequence[str], until: date
) -> DataFrame:
    """Fill the gaps around each key's disjoint periods, up to ``until``, with periods whose ``state`` is null.

    The gap before the first period is unbounded, so its ``_from`` is null.
    """
    key_window = Window.partitionBy(key).orderBy("first_day")
    helper_columns = {
        "_state": to_struct(columns),
        "_previous_end": F.lag("last_day").over(key_window),
        "_is_last": F.lead("first_day").over(key_window).isNull(),
    }
    period_and_gaps = f"""stack(3,
        _previous_end + 1, first_day - 1, NULL,
        first_day, last_day, _state,
        last_day + 1, IF(_is_last, DATE '{until}', last_day), NULL
    ) AS (_from, _to, state)"""
    return (
        periods.withColumns(helper_columns)
        .selectExpr(key, period_and_gaps)
        .filter("_from IS NULL OR _from <= _to")
    )


def join_timeline(
    periods: DataFrame,
    history: DataFrame,
    key: str,
    columns: Sequence[str],
    until: date,
    spread_by: str,
) -> DataFrame:
    """Add ``columns`` from another history to ``periods``, joining on ``key``.

    ``periods`` is the output of ``build_timeline`` or ``merge_adjacent_periods``. The added columns are null on
    days when that history has no version. Periods are split only where these values change.
    """
    # A version whose values are all null is treated as part of the surrounding gap.
    non_null = build_timeline(history, key, columns, until).filter(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    gap_filled = _fill_gaps(
        merge_adjacent_periods(non_null, key, columns), key, columns, until
    )
    overlaps = F.expr("(_from IS NULL OR _from <= last_day) AND first_day <= _to")
    return (
        salted_join(periods, gap_filled, key, "left", spread_by, where=overlaps)
        .withColumns(
            {
                "first_day": F.greatest("first_day", "_from"),
                "last_day": F.least("last_day", "_to"),
            }
        )
        .select(*periods.columns, "state.*")
    )


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return one row per ``day`` from ``first_day`` to ``last_day``, inclusive."""
    days = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return days.selectExpr(f"date_add(DATE '{first_day}', CAST(id AS INT)) AS day")
