"""Point-in-time joins between expense claims and the employee history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.hr import EMPLOYEE
from varve.jobs.catch_up import catch_up
from varve.jobs.facts import FactDefinition, FactTable
from varve.sources.extract import Extract

CLAIMS = FactDefinition(
    "expense_claims", EMPLOYEE, ["claim_id"], ["employee_id"], "spent_on"
)

_CLAIM_COLUMNS = {
    "claim_id": "bigint",
    "employee_id": "string",
    "spent_on": "date",
    "category": "string",
    "amount": "decimal(18,2)",
}


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each expense claim to the employee version valid on the expense date."""
    extract = Extract(spark, data_dir)
    claims = extract.table(CLAIMS.name, _CLAIM_COLUMNS).distinct()
    return CLAIMS.with_versions(claims, extract.history(EMPLOYEE))


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims against a stale silver table, merge the pending loads, and return the restated claims."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake(loads=True, history=True)
    fact_table = FactTable(lake, CLAIMS)
    fact_table.add(extract.table(CLAIMS.name, _CLAIM_COLUMNS))
    catch_up(lake, EMPLOYEE)
    return fact_table.restate().select(
        "claim_id",
        "employee_id",
        "spent_on",
        "amount",
        "change_kind",
        "changed_columns",
        col("old.department").alias("old_department"),
        col("new.department").alias("new_department"),
    )
