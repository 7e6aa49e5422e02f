"""Salaries against budgets. Employees name their department; they do not hold its id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    exists,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from varve.functions.values import as_doubles, safe_divide
from varve.operators.skew import lookup_join

REPORT_COLUMNS = ["name", "total_salary", "budget", "salary_pct_budget"]


def aggregate_payroll(employees: DataFrame) -> DataFrame:
    """Per department ``name``: ``headcount``, ``n_salaries`` and the exact ``total_salary``."""
    return compute_payroll_delta(employees.withColumn("sign", lit(1)))


def compute_payroll_delta(signed: DataFrame, *also_by: str) -> DataFrame:
    """What employee rows add to each ``payroll``; a row with ``sign`` -1 is taken out of it."""
    return signed.groupBy(col("department").alias("name"), *also_by).agg(
        expr("sum(sign) AS headcount"),
        expr("sum(IF(salary IS NULL, 0, sign)) AS n_salaries"),
        expr("sum(IF(sign > 0, salary, -salary)) AS total_salary"),
    )


def sum_payrolls(payrolls: DataFrame) -> DataFrame:
    """Add up payrolls and changes. A department goes with its last employee, a total with its last salary."""
    total = when(F.sum("n_salaries") > 0, F.sum("total_salary"))
    return (
        payrolls.groupBy("name")
        .agg(
            F.sum("headcount").alias("headcount"),
            F.sum("n_salaries").alias("n_salaries"),
            total.alias("total_salary"),
        )
        .filter("headcount > 0")
    )


def compare_to_budget(
    totals: DataFrame, departments: DataFrame, *also_on: str
) -> DataFrame:
    """Give each department row the payroll of its name, and the share of its budget that this takes.

    Departments without staff and staff without a department give no row; see ``unmatched``.
    """
    matched = lookup_join(
        departments.filter("name IS NOT NULL"), totals, ["name", *also_on]
    )
    share = {"salary_pct_budget": safe_divide("total_salary", "budget")}
    return matched.withColumns({**share, **as_doubles("total_salary", "budget")})


def department_stats(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The gold report, from the employee and department rows in force."""
    return compare_to_budget(aggregate_payroll(employees), departments).select(
        "department_id", *REPORT_COLUMNS
    )


def diff_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each report row with the number of ``copies`` that the later report has more, or fewer."""
    signed = earlier.select(*REPORT_COLUMNS, lit(-1).alias("copies")).unionByName(
        later.select(*REPORT_COLUMNS, lit(1).alias("copies"))
    )
    return (
        signed.groupBy(*REPORT_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def find_unmatched_records(
    employees: DataFrame, departments: DataFrame, names_ever: DataFrame
) -> DataFrame:
    """What the report leaves out on either ``side``, and the ``reason``.

    Args:
        names_ever: every ``name`` that a department has had, to tell outdated names from unknown.
    """
    sides = ("employee", "department")
    stacked = (
        employees.selectExpr(
            "'employee' AS side", "department AS name", "salary AS amount"
        )
        .unionByName(
            departments.selectExpr("'department' AS side", "name", "budget AS amount")
        )
        .unionByName(names_ever.select("name"), allowMissingColumns=True)
    )
    figures = [
        expr(f"""
            struct('{side}' AS side, count_if(side = '{side}') AS n_rows,
                   sum(IF(side = '{side}', amount, NULL)) AS amount)""")
        for side in sides
    ]
    names = stacked.groupBy("name").agg(
        array(*figures).alias("sides"), bool_or(isnull("side")).alias("ever_used")
    )
    reason = expr("""
        CASE WHEN name IS NULL THEN 'null_name'
             WHEN side = 'department' THEN 'no_staff'
             WHEN ever_used THEN 'former_name'
             ELSE 'unknown' END""")
    return (
        names.filter(isnull("name") | exists("sides", lambda side: side.n_rows == 0))
        .select("name", "ever_used", inline("sides"))
        .filter("n_rows > 0")
        .select(
            "side",
            "name",
            reason.alias("reason"),
            "n_rows",
            col("amount").cast("double"),
        )
    )


def compute_salary_rollup(employees: DataFrame) -> DataFrame:
    """Payroll by department and job title, by department, and of everybody."""
    jobs = employees.groupBy("department", "job_title").agg(
        count("*").alias("headcount"),
        count("salary").alias("n_salaries"),
        F.sum("salary").alias("total_salary"),
    )
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'job' WHEN 1 THEN 'department' ELSE 'all' END"
    )
    sums = ["headcount", "n_salaries", "total_salary"]
    return (
        jobs.rollup("department", "job_title")
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in sums])
        .select("grain", "department", "job_title", *sums)
        .withColumns(
            {
                **as_doubles("total_salary"),
                "mean_salary": safe_divide("total_salary", "n_salaries"),
            }
        )
    )
