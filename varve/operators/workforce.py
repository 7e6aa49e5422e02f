"""Monthly headcount movements and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    trunc,
)

from varve.functions.calendar import month_ends
from varve.functions.values import safe_divide
from varve.hr import EMPLOYEE
from varve.operators.skew import one_per
from varve.operators.state import (
    key_not_null_condition,
    get_version_transitions,
    version_window,
    filter_history_until,
    with_previous,
)

_FLOW_COLUMNS = ("joined", "left", "moved_in", "moved_out")


def compute_headcount_movements(history: DataFrame, year: int) -> DataFrame:
    """Compute each department's monthly opening and closing headcount, with joiners, leavers and transfers."""
    # Collapse all history before the year into one month to establish the opening headcounts.
    month = greatest(last_day("ds"), lit(date(year - 1, 12, 31)))
    rows = (
        filter_history_until(history, date(year, 12, 31))
        .filter(key_not_null_condition(EMPLOYEE))
        .withColumn("month", month)
    )
    closing_states = one_per(rows, [*EMPLOYEE.key, "month"], ["ds", "row_id"])
    flow_events = expr("""array(
        struct(department, IF(live, IF(was_live, 'moved_in', 'joined'), NULL) AS flow),
        struct(previous_department AS department,
               IF(was_live, IF(live, 'moved_out', 'left'), NULL) AS flow))""")
    flows = (
        with_previous(closing_states, EMPLOYEE, "department")
        .filter("NOT (live AND was_live AND department <=> previous_department)")
        .select("month", inline(flow_events))
        .filter("flow IS NOT NULL")
        .groupBy("department", "month")
        .agg(
            *[
                count_if(col("flow") == flow).alias(f"n_{flow}")
                for flow in _FLOW_COLUMNS
            ]
        )
    )

    window = Window.partitionBy("department").orderBy("month")
    net_change = expr("n_joined + n_moved_in - n_left - n_moved_out")
    zero_filled_flows = {
        f"n_{flow}": expr(f"IF(month_end = month, n_{flow}, 0)")
        for flow in _FLOW_COLUMNS
    }
    return (
        _forward_fill_months(
            flows.withColumn("n_closing", F.sum(net_change).over(window)), window, year
        )
        .withColumns(zero_filled_flows)
        .withColumn("n_opening", col("n_closing") - net_change)
        .filter("n_opening > 0 OR n_closing > 0")
        .select("month_end", "department", "n_opening", *zero_filled_flows, "n_closing")
    )


def compute_cohort_retention(history: DataFrame, year: int) -> DataFrame:
    """Compute month-end retention for cohorts of employees first seen in the same month."""
    first_seen = F.min("ds").over(version_window(EMPLOYEE))
    changes = (
        get_version_transitions(
            filter_history_until(history, date(year, 12, 31)), EMPLOYEE
        )
        .filter("live != was_live")
        .withColumn("first_seen", first_seen)
        .groupBy(
            trunc("first_seen", "month").alias("cohort_month"),
            last_day("ds").alias("month"),
        )
        .agg(
            expr("count_if(ds = first_seen)").alias("n_new"),
            expr("sum(IF(live, 1, -1))").alias("growth"),
        )
    )
    window = Window.partitionBy("cohort_month").orderBy("month")
    running_totals = {
        "cohort_size": F.sum("n_new").over(window),
        "n_present": F.sum("growth").over(window),
    }
    return _forward_fill_months(
        changes.withColumns(running_totals), window, year
    ).select(
        "cohort_month",
        "month_end",
        *running_totals,
        safe_divide("n_present", "cohort_size").alias("retention"),
    )


def _forward_fill_months(
    monthly_df: DataFrame, window: WindowSpec, year: int
) -> DataFrame:
    """Forward-fill each ``month`` row to every ``month_end`` in ``year`` before the next row."""
    last_month = coalesce(
        add_months(lead("month").over(window), -1), lit(date(year, 12, 31))
    )
    return (
        monthly_df.withColumn("last_month", last_month)
        .withColumn("month_end", explode(month_ends("month", "last_month")))
        .filter(F.year("month_end") == year)
    )
