"""Salary and attrition models. Both use only job title and tenure as features, never PII.

Employees with the same title and months of tenure have identical features, so the models are trained
on one weighted row per group rather than one row per employee.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    expr,
    floor,
    isnull,
    lead,
    least,
    lit,
    months_between,
    pmod,
    regexp_extract_all,
    sequence,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from varve.hr import EMPLOYEE
from varve.operators.skew import lookup_join
from varve.operators.state import LIVE_CONDITION, version_window, versions
from varve.sources.scratch import materialize

# Number of features that job title tokens are hashed into.
TITLE_FEATURES = 256
# Longer or negative tenures come from placeholder dates and are treated as unknown.
MAX_TENURE_MONTHS = 45 * 12
# One in this many labelled employees is held out from training for evaluation.
HOLDOUT_MODULUS = 5
# Ridge (L2) penalties, in units of one employee's sample weight.
SALARY_PENALTY = 0.3
ATTRITION_PENALTY = 4.0

_GROUP_COLUMNS = ["job_title", "tenure"]


def predict_salaries(employees: DataFrame, as_of_date: date) -> DataFrame:
    """Return a ``predicted_salary`` for every employee, training on those with a plausible salary.

    A ridge regression on tenure and title tokens generalizes to unseen titles. For titles in the
    training set, the mean residual is added back, with more shrinkage for smaller samples.
    """
    is_labelled = coalesce(expr(EMPLOYEE.field("salary").plausible), lit(False))
    in_holdout = pmod(xxhash64("employee_id"), lit(HOLDOUT_MODULUS)) == 0
    dataset = materialize(
        employees.select(
            "employee_id",
            "salary",
            "job_title",
            _tenure_months(lit(as_of_date)).alias("tenure"),
            (is_labelled & in_holdout).alias("held_out"),
            (is_labelled & ~in_holdout).alias("trains"),
        )
    )
    train_df = materialize(
        dataset.filter("trains")
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("weight"),
            avg("salary").cast("double").alias("label"),
            var_pop("salary").alias("variance"),
        )
    )
    predict = _fit_glm(train_df, "gaussian", SALARY_PENALTY)
    predictions = lookup_join(
        predict(dataset),
        _estimate_title_effects(predict(train_df)),
        ["job_title"],
        "left",
    )
    salary = F.round(col("prediction") + zeroifnull("correction"), 2)
    return predictions.select(
        "employee_id", "salary", "held_out", salary.alias("predicted_salary")
    )


def predict_attrition_risk(
    history: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Predict the ``risk`` of deletion within the horizon for each employee live on ``as_of_date``.

    A Poisson regression fits the attrition rate on all time at risk up to ``as_of_date``, so the history
    may be shorter than the horizon. ``has_left`` is the observed outcome, included for evaluation.
    """
    periods = materialize(
        versions(history, EMPLOYEE)
        .select(
            "employee_id",
            "job_title",
            "hire_date",
            "ds",
            "ds_deleted",
            lead("ds").over(version_window(EMPLOYEE)).alias("ends"),
            F.min(expr(f"IF({LIVE_CONDITION}, NULL, ds)"))
            .over(Window.partitionBy("employee_id").orderBy(desc("ds")))
            .alias("leaves"),
        )
        .filter(expr(LIVE_CONDITION) & (col("ds") <= as_of_date))
    )
    predict = _fit_glm(
        materialize(_compute_time_at_risk(periods, as_of_date, horizon_days)),
        "poisson",
        ATTRITION_PENALTY,
    )
    active = periods.filter(isnull("ends") | (col("ends") > as_of_date)).withColumn(
        "tenure", _tenure_months(lit(as_of_date))
    )
    return predict(active).select(
        "employee_id",
        F.round(1 - exp(-zeroifnull("prediction")), 6).alias("risk"),
        (datediff("leaves", lit(as_of_date)) <= horizon_days)
        .eqNullSafe(True)
        .alias("has_left"),
    )


def _compute_time_at_risk(
    periods: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Compute exposure (``weight``) and deletion rate (``label``) per title and tenure, up to ``as_of_date``.

    Time is measured in horizons. Tenure grows during a long period, so each is split into horizon-length intervals.
    """
    end = least("ends", lit(as_of_date))
    interval_starts = sequence(
        "ds", date_sub(end, 1), lit(timedelta(days=horizon_days))
    )
    remaining_days = datediff(end, "start")
    exposure = F.sum(least(remaining_days, lit(horizon_days))) / horizon_days
    n_deleted = count_if((col("leaves") == end) & (remaining_days <= horizon_days))
    return (
        periods.filter(col("ds") < as_of_date)
        .withColumn("start", explode(interval_starts))
        .groupBy("job_title", _tenure_months(col("start")).alias("tenure"))
        .agg(exposure.alias("weight"), (n_deleted / exposure).alias("label"))
    )


def _tenure_months(as_of_date: Column) -> Column:
    months = floor(months_between(as_of_date, "hire_date"))
    return when(months.between(0, MAX_TENURE_MONTHS), months)


def _with_features(df: DataFrame) -> DataFrame:
    inputs = df.withColumns(
        {
            "words": regexp_extract_all(
                expr("lower(nvl(job_title, ''))"), lit(r"[^\s,]+"), 0
            ),
            "years": expr("nvl(least(tenure / 12, 10) * int(tenure IS NOT NULL), 0)"),
            "no_tenure": expr("double(tenure IS NULL)"),
        }
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="title", numFeatures=TITLE_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["title", "years", "no_tenure"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(inputs))


def _fit_glm(
    train_df: DataFrame, family: str, penalty: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit a weighted GLM to ``label`` and return a function that adds a ``prediction`` column."""
    total_weight, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lambda df: df.withColumn("prediction", lit(min_label).cast("double"))
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty / total_weight, tol=1e-4
    )
    model = regression.fit(_with_features(train_df))
    return lambda df: model.transform(_with_features(df))


def _estimate_title_effects(predictions: DataFrame) -> DataFrame:
    """Estimate each title's mean residual with empirical Bayes shrinkage."""
    title_stats = (
        predictions.withColumn("residual", expr("label - prediction"))
        .groupBy("job_title")
        .agg(
            F.sum("weight").alias("n"),
            expr("sum(weight * residual) / sum(weight)").alias("mean"),
            expr("sum(weight * (variance + residual * residual))").alias("squares"),
        )
    )
    within_sql = "nvl(try_divide(sum(squares - n * mean * mean), sum(n - 1)), 0)"
    between_sql = f"try_divide(sum(n * mean * mean) - count(*) * {within_sql}, sum(n))"
    within_var, between_var = title_stats.selectExpr(
        f"greatest({within_sql}, 0)", f"greatest({between_sql}, 0)"
    ).first()
    reliability = try_divide(
        col("n") * between_var, col("n") * between_var + within_var
    )
    return title_stats.select(
        "job_title", (reliability * col("mean")).alias("correction")
    )
