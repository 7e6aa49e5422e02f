"""Test report, identity and profiling queries against hand-calculated results. All people are fictional."""

from datetime import date, timedelta

import pytest

from tests.odd_extract import write_extract
from tests.results import assert_rows
from varve.plans import identity, quality, reports

JAN_1, JAN_11, JAN_21, JAN_31 = (
    date(2024, 1, day_number) for day_number in (1, 11, 21, 31)
)
FEB_1, FEB_11, FEB_29 = (date(2024, 2, day_number) for day_number in (1, 11, 29))
MAR_1 = date(2024, 3, 1)
MAR_31 = date(2024, 3, 31)
DEC_31 = date(2024, 12, 31)
HIRED = date(2020, 5, 5)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [
        dict(zip(columns.split(), row), row_id=n, ds_first=JAN_1)
        for n, row in enumerate(values)
    ]


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    """``a`` gets a raise, then transfers with a pay cut; ``b`` joins, leaves and is rehired. Labs is renamed."""
    employees = make_rows(
        "ds employee_id department salary ds_deleted",
        (JAN_1, "a", "Sales", 366),
        (JAN_11, "b", "Sales", 732),
        (JAN_21, "a", "Sales", 1098),
        (FEB_1, "b", "Sales", 732, FEB_1),
        (FEB_11, "a", "Labs", 732),
        (MAR_1, "b", "Sales", 1098),
    )
    departments = make_rows(
        "ds department_id name budget",
        (JAN_1, "s", "Sales", 1000),
        (JAN_1, "l", "Labs", 732),
        (MAR_1, "l", "Research", 732),
    )
    data_dir = tmp_path_factory.mktemp("company")
    return write_extract(
        data_dir, employee_history=employees, department_history=departments
    )


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    employees = make_rows(
        "ds employee_id department job_title salary",
        *[(JAN_1, key, "Sales", "Clerk", 4999) for key in "abc"],
        (JAN_1, "d", "  ", None, 5000),
        (JAN_11, "a", "Sales", "Clerk", 4999),
        (JAN_11, "d", None, "  ", 5000),
    )
    departments = make_rows("ds department_id", (JAN_11, "s"))
    data_dir = tmp_path_factory.mktemp("deliveries")
    return write_extract(
        data_dir, employee_loads=employees, department_loads=departments
    )


def test_payroll_bridge_reconciles_each_month(spark, company):
    months = [(JAN_1, 0, 1098, 0, 732, 0, 1830), (FEB_1, 1830, 0, 732, 0, 366, 732)]
    assert_rows(
        reports.payroll_bridge(spark, company),
        [],
        [*months, (MAR_1, 732, 1098, 0, 0, 0, 1830)],
    )


def test_salaries_accrue_daily(spark, company):
    assert_rows(
        reports.payroll_accrual(spark, company).filter(f"month_start < '{MAR_1}'"),
        [],
        [
            (JAN_1, "Sales", 31 + 21, 52 / 31, 20 * 1 + 11 * 3 + 21 * 2),
            (FEB_1, "Sales", 10, 10 / 29, 10 * 3),
            (FEB_1, "Labs", 19, 19 / 29, 19 * 2),
        ],
    )


def test_pay_raise_does_not_split_over_budget_period(spark, company):
    periods = [("s", JAN_11, date(2024, 2, 10), 31, 830), ("s", MAR_1, DEC_31, 306, 98)]
    assert_rows(reports.over_budget_periods(spark, company), [], periods)


def test_month_end_stats_exclude_renamed_department(spark, company):
    assert_rows(
        reports.department_stats_month_ends(spark, company).filter(
            f"month_end <= '{MAR_31}'"
        ),
        ["month_end", "name", "total_salary", "salary_pct_budget", "headcount"],
        [
            (JAN_31, "Sales", 1830, 1.83, 2),
            (FEB_29, "Labs", 732, 1, 1),
            (MAR_31, "Sales", 1098, 1.098, 1),
        ],
    )


def test_assignment_ends_when_employee_or_department_version_ends(spark, company):
    assert_rows(
        reports.employee_department_timeline(spark, company),
        ["employee_id", "department_id", "valid_from", "valid_to"],
        [
            ("a", "s", JAN_1, JAN_21),
            ("a", "s", JAN_21, FEB_11),
            ("a", "l", FEB_11, MAR_1),
            ("b", "s", JAN_11, FEB_1),
            ("b", "s", MAR_1, None),
        ],
    )


def test_headcounts_reconcile(spark, company):
    assert_rows(
        reports.headcount_movements(spark, company).filter(f"month_end <= '{MAR_31}'"),
        [],
        [
            (JAN_31, "Sales", 0, 2, 0, 0, 0, 2),
            (FEB_29, "Sales", 2, 0, 1, 0, 1, 0),
            (FEB_29, "Labs", 0, 0, 0, 1, 0, 1),
            (MAR_31, "Sales", 0, 1, 0, 0, 0, 1),
            (MAR_31, "Labs", 1, 0, 0, 0, 0, 1),
        ],
    )


def test_rehire_counts_in_original_cohort(spark, company):
    retention_df = reports.cohort_retention(spark, company).filter(
        f"month_end <= '{MAR_31}'"
    )
    months = [(JAN_31, 2, 2, 1), (FEB_29, 2, 1, 0.5), (MAR_31, 2, 2, 1)]
    assert_rows(retention_df, [], [(JAN_1, *month) for month in months])


def test_rekeying_requires_new_id_on_deletion_date(spark, tmp_path):
    history = make_rows(
        "ds employee_id first_name last_name hire_date salary ds_deleted",
        (JAN_1, "old", "Ann", "Lee", HIRED, 1),
        (FEB_1, "old", "Ann", "Lee", HIRED, 1, FEB_1),
        (FEB_1, "new", "Ann", "Lee", HIRED, 2),
        (FEB_1, "namesake", "Ann", "Lee", JAN_1, 1),
        (MAR_1, "later", "Ann", "Lee", HIRED, 1),
    )
    result_df = identity.rekeyed_employees(
        spark, write_extract(tmp_path, employee_history=history)
    )
    assert_rows(result_df, [], [(FEB_1, "old", "new", 1)])


def test_shared_contacts_link_ids_transitively_except_placeholders(spark, tmp_path):
    history = make_rows(
        "ds employee_id email phone_number",
        (JAN_1, "a", "x@x.example"),
        (JAN_1, "b", "X@x.example", "1"),
        (JAN_1, "c", None, "1"),
        (JAN_1, "d", "1"),
        *[(JAN_1, f"s{n}", None, "switchboard") for n in range(21)],
    )
    singletons = [(key, key, 1) for key in ["d", *[f"s{n}" for n in range(21)]]]
    result_df = identity.person_identity_clusters(
        spark, write_extract(tmp_path, employee_history=history)
    )
    assert_rows(result_df, [], [*[(key, "a", 3) for key in "abc"], *singletons])


def test_names_within_edit_distance_one_match_non_transitively(spark, tmp_path):
    names = {"a": "Ann", "b": "ANN", "c": "Anne", "d": "Anna", "e": "Annex"}
    people = [(JAN_1, key, name, "Lee", HIRED) for key, name in names.items()]
    people.append((JAN_1, "f", "Ann", "Lee", JAN_1))
    history = make_rows("ds employee_id first_name last_name hire_date", *people)
    result_df = identity.near_duplicate_persons(
        spark, write_extract(tmp_path, employee_history=history)
    )
    fuzzy_matches = [(*pair, HIRED, 1) for pair in ("ac", "ad", "bc", "bd", "cd", "ce")]
    assert_rows(result_df, [], [("a", "b", HIRED, 0), *fuzzy_matches])


def test_outdated_department_name_resolves_to_current_name(spark, company):
    lineages = [
        ("Sales", "s", 1, 1, "Sales"),
        *[(n, "l", 1, 2, "Research") for n in ("Labs", "Research")],
    ]
    assert_rows(identity.department_lineage(spark, company), [], lineages)
    repairs_df = identity.department_name_repairs(spark, company)
    assert_rows(repairs_df, [], [("Labs", "renamed", "Research", 1, 732)])


def test_column_profile_reports_nulls_blanks_and_lengths(spark, deliveries):
    assert_rows(
        quality.column_profile(spark, deliveries).filter(
            "column_name IN ('department', 'salary')"
        ),
        [],
        [
            (JAN_1, "department", 4, 0, 1, 2, 3, 2, 5),
            (JAN_1, "salary", 4, 0, 0, 2, 3, 7, 7),
            (JAN_11, "department", 2, 1, 0, 1, 1, 5, 5),
            (JAN_11, "salary", 2, 0, 0, 2, 1, 7, 7),
        ],
    )


def test_drift_is_total_variation_distance(spark, deliveries):
    assert_rows(
        quality.load_drift(spark, deliveries),
        ["column_name", "distance", "n_new", "n_vanished"],
        [("department", 0.5, 1, 1), ("job_title", 0.5, 1, 1), ("salary", 0.25, 0, 0)],
    )


def test_load_calendar_shows_gaps_and_report_readiness(spark, deliveries):
    assert_rows(
        quality.load_calendar(spark, deliveries)
        .filter("ds >= '2024-01-10'")
        .drop("ds"),
        [],
        [
            ("employee", 0, JAN_1, 9, None, False),
            ("department", 0, None, None, None, False),
            ("employee", 2, JAN_1, 0, 0.5, True),
            ("department", 1, None, 0, None, True),
        ],
    )


def test_fingerprint_changes_when_value_shifts_to_next_column(spark, deliveries):
    groups = [(0, "a", 2), (1, "b", 1), (2, "c", 1), (3, "d", 1), (5, "d", 1)]
    result_df = quality.row_fingerprint_groups(spark, deliveries)
    assert_rows(result_df, ["first_row_id", "employee_id", "n_days"], groups)


def test_only_volume_spikes_beyond_six_deviations_are_anomalies(spark, tmp_path):
    sizes = [1] * 28 + [7, 8]
    history = make_rows(
        "ds",
        *[
            (JAN_1 + timedelta(days=n),)
            for n, size in enumerate(sizes)
            for _ in range(size)
        ],
    )
    result_df = quality.change_volume_anomalies(
        spark, write_extract(tmp_path, employee_history=history)
    )
    assert_rows(
        result_df.filter("is_anomaly"),
        [],
        [("employee", date(2024, 1, 30), "live", 8, 1, 0, True)],
    )
