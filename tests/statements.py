"""Reference DuckDB SQL for each query with exact results, keyed by query name."""

from varve.plans import (
    chains_sql,
    facts_sql,
    history_sql,
    identity_sql,
    landing_sql,
    quality_sql,
    reports_sql,
    silver_sql,
    streams_sql,
    upkeep_sql,
)

STATEMENTS = {
    "csv_to_bronze": landing_sql.CSV_TO_BRONZE,
    "bronze_replace_day": landing_sql.BRONZE_REPLACE_DAY,
    "landing_header_check": landing_sql.LANDING_HEADER_CHECK,
    "landing_type_inference": landing_sql.LANDING_TYPE_INFERENCE,
    "landing_quarantine": landing_sql.LANDING_QUARANTINE,
    "landing_optional_columns": landing_sql.LANDING_OPTIONAL_COLUMNS,
    "landing_rename_and_cast": landing_sql.LANDING_RENAME_AND_CAST,
    "landing_undeclared_columns": landing_sql.LANDING_UNDECLARED_COLUMNS,
    "employee_landing_to_silver": chains_sql.EMPLOYEE_LANDING_TO_SILVER,
    "department_landing_to_silver": chains_sql.DEPARTMENT_LANDING_TO_SILVER,
    "landing_to_gold": chains_sql.LANDING_TO_GOLD,
    "history_add_column": chains_sql.HISTORY_ADD_COLUMN,
    "quarantine_false_deletions": chains_sql.QUARANTINE_FALSE_DELETIONS,
    "silver_first_load": silver_sql.SILVER_FIRST_LOAD,
    "bronze_to_silver": silver_sql.BRONZE_TO_SILVER,
    "silver_rerun_day": silver_sql.SILVER_RERUN_DAY,
    "silver_catch_up": silver_sql.SILVER_CATCH_UP,
    "catch_up_resume": silver_sql.CATCH_UP_RESUME,
    "history_backfill": silver_sql.HISTORY_BACKFILL,
    "history_replay": silver_sql.HISTORY_REPLAY,
    "late_load_guard": silver_sql.LATE_LOAD_GUARD,
    "late_load_splice": silver_sql.LATE_LOAD_SPLICE,
    "composite_key_delta": silver_sql.COMPOSITE_KEY_DELTA,
    "current_state": history_sql.CURRENT_STATE,
    "state_as_of": history_sql.STATE_AS_OF,
    "latest_version": history_sql.LATEST_VERSION,
    "validity_intervals": history_sql.VALIDITY_INTERVALS,
    "change_counts": history_sql.CHANGE_COUNTS,
    "key_lives": history_sql.KEY_LIVES,
    "column_change_log": history_sql.COLUMN_CHANGE_LOG,
    "change_noise": history_sql.CHANGE_NOISE,
    "net_changes": history_sql.NET_CHANGES,
    "tracked_column_spans": history_sql.TRACKED_COLUMN_SPANS,
    "point_in_time_lookup": facts_sql.POINT_IN_TIME_LOOKUP,
    "fact_restatement": facts_sql.FACT_RESTATEMENT,
    "current_table_upsert": upkeep_sql.CURRENT_TABLE_UPSERT,
    "history_compaction": upkeep_sql.HISTORY_COMPACTION,
    "history_repair": upkeep_sql.HISTORY_REPAIR,
    "history_retention": upkeep_sql.HISTORY_RETENTION,
    "mask_pii": upkeep_sql.MASK_PII,
    "reidentification_risk": upkeep_sql.REIDENTIFICATION_RISK,
    "erase_leavers_pii": upkeep_sql.ERASE_LEAVERS_PII,
    "full_load_csv_export": upkeep_sql.FULL_LOAD_CSV_EXPORT,
    "quality_report": quality_sql.QUALITY_REPORT,
    "load_reference_check": quality_sql.LOAD_REFERENCE_CHECK,
    "load_key_check": quality_sql.LOAD_KEY_CHECK,
    "deletion_guard": quality_sql.DELETION_GUARD,
    "null_key_delta_audit": quality_sql.NULL_KEY_DELTA_AUDIT,
    "load_calendar": quality_sql.LOAD_CALENDAR,
    "column_profile": quality_sql.COLUMN_PROFILE,
    "load_drift": quality_sql.LOAD_DRIFT,
    "row_fingerprint_groups": quality_sql.ROW_HASH_GROUPS,
    "history_integrity_audit": quality_sql.HISTORY_INTEGRITY_AUDIT,
    "state_reconciliation": quality_sql.STATE_RECONCILIATION,
    "change_volume_anomalies": quality_sql.CHANGE_VOLUME_ANOMALIES,
    "department_stats": reports_sql.DEPARTMENT_STATS,
    "department_stats_as_of": reports_sql.DEPARTMENT_STATS_AS_OF,
    "department_stats_incremental": reports_sql.DEPARTMENT_STATS_INCREMENTAL,
    "department_stats_month_ends": reports_sql.DEPARTMENT_STATS_MONTH_ENDS,
    "unmatched_departments": reports_sql.UNMATCHED_DEPARTMENTS,
    "salary_by_department": reports_sql.SALARY_BY_DEPARTMENT,
    "employee_department_timeline": reports_sql.EMPLOYEE_DEPARTMENT_TIMELINE,
    "headcount_movements": reports_sql.HEADCOUNT_MOVEMENTS,
    "payroll_bridge": reports_sql.PAYROLL_BRIDGE,
    "payroll_accrual": reports_sql.PAYROLL_ACCRUAL,
    "over_budget_periods": reports_sql.OVER_BUDGET_PERIODS,
    "cohort_retention": reports_sql.COHORT_RETENTION,
    "stream_file_drop": streams_sql.STREAM_FILE_DROP,
    "stream_loads_to_bronze": streams_sql.STREAM_LOADS_TO_BRONZE,
    "stream_load_monitor": streams_sql.STREAM_LOAD_MONITOR,
    "stream_current_state": streams_sql.STREAM_CURRENT_STATE,
    "stream_department_stats": streams_sql.STREAM_DEPARTMENT_STATS,
    "stream_salary_alerts": streams_sql.STREAM_SALARY_ALERTS,
    "rekeyed_employees": identity_sql.REKEYED_EMPLOYEES,
    "person_identity_clusters": identity_sql.PERSON_IDENTITY_CLUSTERS,
    "department_lineage": identity_sql.DEPARTMENT_LINEAGE,
    "department_name_repairs": identity_sql.DEPARTMENT_NAME_REPAIRS,
    "near_duplicate_persons": identity_sql.NEAR_DUPLICATE_PERSONS,
}
