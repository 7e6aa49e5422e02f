"""Sketch and model queries. Results are approximate, so tests check error bounds instead of reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from varve.days import Day, parse_day
from varve.hr import EMPLOYEE
from varve.jobs import quality
from varve.operators import models, sketches
from varve.operators.state import current_rows, get_state_as_of
from varve.sources.extract import Extract

PERCENTILES = (10, 25, 50, 75, 90)
WATCHED_COLUMNS = ("department", "job_title", "email", "phone_number")

# With an estimation error below a quarter of this threshold, every value with a frequency above 1%
# is reported, and none below 0.5%.
DOMINANT_SHARE = 0.0075


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in each employee load."""
    return sketches.estimate_column_cardinality(
        Extract(spark, data_dir).loads(EMPLOYEE), EMPLOYEE
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles by job title for current employees."""
    employees = current_rows(
        Extract(spark, data_dir).history_for_state(EMPLOYEE), EMPLOYEE
    )
    return sketches.estimate_quantiles(
        employees, "job_title", "salary", PERCENTILES
    ).select(
        "job_title",
        "percentile",
        col("n_values").alias("n_salaries"),
        col("estimate").alias("approx_salary"),
    )


def approx_history_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of ids and row contents from stored daily load summaries."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    quality.summarise_new_loads(lake, "employee")
    return sketches.estimate_cumulative_counts(
        quality.load_summaries_table(lake, EMPLOYEE).read()
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent column values, such as placeholder emails, shared phones and oversized departments."""
    watched_columns = {name: col(name) for name in WATCHED_COLUMNS}
    return sketches.find_frequent_values(
        Extract(spark, data_dir).loads(EMPLOYEE), watched_columns, DOMINANT_SHARE
    )


def salary_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict current employees' salaries from job and tenure to impute missing values and detect outliers."""
    history = Extract(spark, data_dir).history(EMPLOYEE)
    latest_day = history.agg(F.max("ds")).first()[0] or date.max
    return models.predict_salaries(get_state_as_of(history, EMPLOYEE), latest_day)


def attrition_risk_model(
    spark: SparkSession, data_dir: str, day: Day = "2024-06-30", horizon_days: int = 180
) -> DataFrame:
    """Train on past deletions to predict attrition risk within the horizon for employees live on ``day``."""
    history = Extract(spark, data_dir).history(EMPLOYEE)
    return models.predict_attrition_risk(history, parse_day(day), horizon_days)
