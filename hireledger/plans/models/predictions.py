"""Models for placement fall-off, job time to close and inventory forecasting.

All use a time-based split: they train on data known before a cutoff and score what came after it.
Categorical features are hashed, so unseen values need no special handling and no vocabulary has to be collected.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.entities import JOBS, PLACEMENTS
from hireledger.functions.rules import LINES_OF_BUSINESS
from hireledger.operators.timeline import build_calendar
from hireledger.plans.reports.inventory import (
    compute_daily_levels,
    build_inventory_periods,
)
from hireledger.session import materialize, observe

FALLOFF_INPUT_COLUMNS = (
    "salary",
    "salary_offered",
    "offer_accept_to_billing_date",
    "affiliate_vendor",
    "flsa",
    "record_type",
    "gross_fee_percentage",
)
JOB_CATEGORIES = (
    "job_family",
    "level",
    "record_type_name",
    "industry",
    "regional_area",
)

_NUM_FEATURES = 1024

# Half-life in days of the weights used to fit the trend, and the trend's daily damping rate over the forecast horizon.
_TREND_HALF_LIFE = 30
_TREND_DECAY = 0.02


def _with_features(
    df: DataFrame, numbers: dict[str, tuple[str, float]], categories: dict[str, str]
) -> DataFrame:
    """Add ``features``. Numeric inputs are centered SQL expressions, clipped to limit outliers, with a null indicator."""
    feature_exprs = {
        f"_{name}": f"coalesce({sql}, '')" for name, sql in categories.items()
    }
    for name, (sql, bound) in numbers.items():
        feature_exprs[f"_{name}"] = (
            f"double(least(greatest(coalesce({sql}, 0), {-bound}), {bound}))"
        )
        feature_exprs[f"_no_{name}"] = f"double(({sql}) IS NULL)"
    hasher = FeatureHasher(
        inputCols=list(feature_exprs), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(
        df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in feature_exprs.items()))
    )


def _margin(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of the model coefficients and the sparse ``features``, plus the intercept.

    ``transform`` would serialize the model with its training summary, which references the SparkSession,
    and a session that has used an ``Observation`` is not serializable.
    """
    weights = F.expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in model.coefficients.toArray())})"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: weights[index] * value,
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def score_falloff(placements: DataFrame, cutoff: date) -> DataFrame:
    """Predict the fall-off ``probability`` of placements created on or after the cutoff using logistic regression.

    If the training set lacks either class, every placement gets the smoothed historical fall-off rate.
    """
    is_training = F.col("created_date_dt") < cutoff
    placements, observation = observe(
        placements,
        fell=F.count_if(is_training & F.col("falloff")),
        held=F.count_if(is_training & ~F.col("falloff")),
    )
    features_df = _with_features(
        materialize(placements),
        numbers={
            "offer_gap": ("ln(try_divide(salary_offered, salary))", 0.5),
            "pay": ("ln(salary / 60000)", 2),
            "wait": ("offer_accept_to_billing_date / 30 - 1", 4),
            "fee": ("gross_fee_percentage / 20 - 1", 1),
        },
        categories={
            "flsa": "lower(flsa)",
            "type": "record_type",
            "vendor": "string(affiliate_vendor IS NULL)",
        },
    )
    positive_count = observation.get["fell"]
    negative_count = observation.get["held"]
    scoring_df = features_df.filter(~is_training)
    if not (positive_count and negative_count):
        return scoring_df.select(
            PLACEMENTS.key,
            "falloff",
            F.lit((positive_count + 1) / (positive_count + negative_count + 2)).alias(
                "probability"
            ),
        )
    training_df = features_df.filter(
        is_training & F.col("falloff").isNotNull()
    ).selectExpr("features", "double(falloff) AS label")
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
    return scoring_df.select(
        PLACEMENTS.key,
        "falloff",
        (1 / (1 + F.exp(-_margin(model)))).alias("probability"),
    )


def predict_days_to_close(jobs: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_days`` from open to close for jobs that had not closed before the cutoff.

    Uses ridge regression on log-transformed days, so effects are multiplicative and the result estimates the median.
    """
    labeled_jobs = jobs.filter("open_date IS NOT NULL").selectExpr(
        "*",
        "IF(closed_date >= open_date, datediff(closed_date, open_date), NULL) AS actual_days",
        f"(closed_date >= open_date AND closed_date < DATE '{cutoff}') IS TRUE AS is_training",
    )
    training_days_sql = "IF(is_training, actual_days, NULL)"
    labeled_jobs, observation = observe(
        labeled_jobs,
        shortest=F.expr(f"min({training_days_sql})"),
        longest=F.expr(f"max({training_days_sql})"),
    )
    features_df = _with_features(
        materialize(labeled_jobs),
        numbers={"pay": ("ln(salary_low / 60000)", 2)},
        categories={name: f"lower(trim({name}))" for name in JOB_CATEGORIES},
    )
    scoring_df = features_df.filter("NOT is_training")
    if observation.get["shortest"] == observation.get["longest"]:
        return scoring_df.selectExpr(
            JOBS.key,
            "actual_days",
            f"double({observation.get['longest'] or 0}) AS predicted_days",
        )
    training_df = features_df.filter("is_training").selectExpr(
        "features", "log1p(actual_days) AS label"
    )
    model = LinearRegression(regParam=0.005, solver="normal").fit(training_df)
    predicted_days = F.greatest(F.expm1(_margin(model)), F.lit(0.0))
    return scoring_df.select(
        JOBS.key, "actual_days", predicted_days.alias("predicted_days")
    )


def forecast_inventory(
    history: DataFrame, start_date: date, last_observed_date: date, horizon_days: int
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` count per line of business after ``last_observed_date``.

    Inventory is a running level, so the forecast starts from the last observed count and adds a damped linear trend.
    The trend is fitted to the whole observed series by exponentially weighted least squares.
    """
    end_date = last_observed_date + timedelta(horizon_days)
    normalized_history = history.withColumn("record_type", F.lower("record_type_name"))
    business_lines = F.explode(F.lit([line.lower() for line in LINES_OF_BUSINESS]))
    calendar = build_calendar(history.sparkSession, start_date, end_date)
    daily_counts = compute_daily_levels(
        build_inventory_periods(normalized_history, end_date, ["record_type"]),
        calendar.withColumn("record_type", business_lines),
    )

    series_window = Window.partitionBy("record_type")
    last_count = F.expr("max(IF(ahead = 0, level, NULL))").over(series_window)
    weight = F.expr(f"IF(ahead <= 0, pow(2, ahead / {_TREND_HALF_LIFE}), 0)")
    sum_w, sum_wx, sum_wy, sum_wxy, sum_wxx = (
        F.sum(weight * F.expr(term)).over(series_window)
        for term in ("1", "ahead", "level", "ahead * level", "pow(ahead, 2)")
    )
    slope = F.coalesce(
        F.try_divide(
            sum_w * sum_wxy - sum_wx * sum_wy, sum_w * sum_wxx - sum_wx * sum_wx
        ),
        F.lit(0.0),
    )
    damped_horizon = (1 - F.pow(F.lit(1 - _TREND_DECAY), "ahead")) / _TREND_DECAY
    return (
        daily_counts.withColumn("ahead", F.datediff("day", F.lit(last_observed_date)))
        .withColumn(
            "forecast", F.greatest(last_count + slope * damped_horizon, F.lit(0.0))
        )
        .filter("ahead > 0")
        .selectExpr("record_type", "day", "level AS actual", "forecast")
    )
