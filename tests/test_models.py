"""Evaluate the models against simple baselines on held-out data."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr

from tests import items
from tests.results import read_records, collect_row_counts
from varve.hr import EMPLOYEE
from varve.operators import models
from varve.operators.state import get_state_as_of
from varve.plans import estimates
from varve.plans.shared_sql import on, state_as_of, versions
from varve.sources.extract import Extract

MIDYEAR = date(2024, 6, 30)


def staff(data_dir: str, as_of: date = date.max) -> dict[str, dict]:
    return {
        row["employee_id"]: row
        for row in read_records(data_dir, state_as_of(EMPLOYEE, on(str(as_of))))
    }


def area_under_curve(predictions: list[tuple[object, bool]]) -> float:
    positives, negatives = (
        [score for score, label in predictions if label == outcome]
        for outcome in (True, False)
    )
    return fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)


def test_holdout_salary_error_is_comparable_to_job_title_mean_baseline(spark, extracts):
    titles = {key: row["job_title"] for key, row in staff(extracts["larger"]).items()}
    rows = estimates.salary_imputation_model(spark, extracts["larger"]).collect()
    labelled = [
        row
        for row in rows
        if row.salary is not None and 50_000 <= row.salary <= 100_000
    ]
    held_out = [row for row in rows if row.held_out]
    assert (
        set(held_out) <= set(labelled) and 0.15 <= len(held_out) / len(labelled) <= 0.25
    )

    train_salaries = defaultdict(list)
    for row in set(labelled) - set(held_out):
        for title in {titles[row.employee_id], None}:
            train_salaries[title].append(float(row.salary))
    baseline = [
        fmean(train_salaries[titles[row.employee_id]] or train_salaries[None])
        for row in held_out
    ]
    baseline_mae = fmean(
        abs(prediction - float(row.salary))
        for prediction, row in zip(baseline, held_out)
    )
    assert (
        fmean(abs(row.predicted_salary - float(row.salary)) for row in held_out)
        <= 1.15 * baseline_mae
    )


def test_holdout_salaries_do_not_leak_into_training(spark, extracts):
    employees = get_state_as_of(
        Extract(spark, extracts["sample"]).history(EMPLOYEE), EMPLOYEE
    )
    original_predictions = models.predict_salaries(employees, MIDYEAR)
    flagged_df = employees.join(
        original_predictions.select("employee_id", "held_out"), "employee_id"
    )
    masked_df = flagged_df.withColumn("salary", expr("IF(held_out, 50000, salary)"))
    masked_predictions = models.predict_salaries(masked_df, MIDYEAR)
    assert collect_row_counts(
        original_predictions.drop("salary")
    ) == collect_row_counts(masked_predictions.drop("salary"))


def test_all_edge_case_employees_get_finite_salary_predictions(spark, extracts):
    rows = estimates.salary_imputation_model(spark, extracts["odd"]).collect()
    assert sorted(row.employee_id for row in rows) == sorted(staff(extracts["odd"]))
    assert all(math.isfinite(row.predicted_salary) for row in rows)


def test_attrition_auc_is_comparable_to_hire_date_baseline(spark, extracts):
    hire_dates = {
        key: row["hire_date"] or date.min
        for key, row in staff(extracts["larger"], MIDYEAR).items()
    }
    rows = estimates.attrition_risk_model(spark, extracts["larger"]).collect()
    baseline_auc = area_under_curve(
        [(hire_dates[row.employee_id], row.has_left) for row in rows]
    )
    assert (
        area_under_curve([(row.risk, row.has_left) for row in rows])
        >= baseline_auc - 0.03
    )


def test_attrition_risk_ignores_future_rows_and_pii(spark, extracts):
    history_df = Extract(spark, extracts["sample"]).history(EMPLOYEE)
    restricted_df = history_df.filter(col("ds") <= MIDYEAR).drop(*EMPLOYEE.personal)
    risks = [
        models.predict_attrition_risk(df, MIDYEAR, 180).drop("has_left")
        for df in (history_df, restricted_df)
    ]
    assert collect_row_counts(risks[0]) == collect_row_counts(risks[1])


def test_all_edge_case_employees_get_valid_risk_and_correct_label(spark, extracts):
    tombstones = read_records(
        extracts["odd"], f"{versions(EMPLOYEE)} WHERE ds_deleted NOT NULL"
    )
    departed_ids = {
        row["employee_id"]
        for row in tombstones
        if 0 < (row["ds"] - MIDYEAR).days <= 180
    }
    expected_labels = [
        (key, key in departed_ids) for key in staff(extracts["odd"], MIDYEAR)
    ]
    rows = estimates.attrition_risk_model(spark, extracts["odd"]).collect()
    assert sorted((row.employee_id, row.has_left) for row in rows) == sorted(
        expected_labels
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_attrition_rate_is_extrapolated_when_history_is_shorter_than_horizon(spark):
    titles = {str(n): "Temp" if n < 100 else "Clerk" for n in range(200)}
    hires = [
        items.live_row(1, employee_id=key, job_title=title)
        for key, title in titles.items()
    ]
    departures = [
        items.tombstone_row(31, employee_id=str(n)) for n in [*range(10), 100]
    ]
    risks = models.predict_attrition_risk(
        items.history(spark, EMPLOYEE, hires + departures), items.day(31), 180
    ).collect()
    risk_by_title = {titles[row.employee_id]: row.risk for row in risks}
    assert risk_by_title["Temp"] == pytest.approx(
        1 - math.exp(-0.1 * 180 / 30), abs=0.1
    )
    assert 0 < risk_by_title["Clerk"] < risk_by_title["Temp"] / 2
