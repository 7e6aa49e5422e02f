"""Test load quality checks: key validation, truncation detection and learned rules. Contact data is synthetic."""

import pytest

from tests.items import ITEM, day, live_row, write_silver_history, write_bronze_loads
from tests.results import assert_rows
from varve import Entity, Field
from varve.jobs import guard, quality

CONTACT = Entity(
    "contact",
    (
        Field("id", "integer", key=True),
        Field("email", personal=True),
        Field("grade"),
        Field("pay", "money"),
    ),
)


def make_valid_load() -> list[list]:
    return [
        [n, f"{'p' if n % 2 else 'pp'}{n:03}@x.example", "AB"[n % 2], 100 + n % 5]
        for n in range(200)
    ]


def test_checked_and_quarantined_rows_reconcile_with_load(lake):
    write_bronze_loads(
        lake,
        {
            1: [("a", "Ann"), ("a", "Al"), ("b", "Bo"), (None, "Nobody")],
            2: [("a", "Ann")],
        },
    )
    lake.bronze(ITEM).append(lake.bronze(ITEM).read().filter("id = 'b'"))
    violations_df = quality.check_keys(lake, ITEM)

    expected_violations = [
        ("a", "conflict", "owner"),
        ("b", "copy", ""),
        (None, "null_id", ""),
    ]
    assert_rows(
        violations_df, ["id", "problem", "disputed_columns"], expected_violations
    )
    expected_valid = [("Al", day(1)), ("Bo", day(1)), ("Ann", day(2))]
    assert_rows(lake.checked_loads(ITEM).read(), ["owner", "ds"], expected_valid)
    expected_quarantined = [
        ("Ann", "superseded", 1),
        ("Bo", "written_twice", 1),
        ("Nobody", "null_id", 1),
    ]
    assert_rows(
        lake.quarantined_rows(ITEM).read(),
        ["owner", "reason", "n_copies"],
        expected_quarantined,
    )


def test_truncated_load_is_not_merged_or_used_as_baseline(lake):
    write_bronze_loads(lake, {1: zip("abcde"), 2: zip("abxyz"), 3: [], 4: zip("abcd")})
    results = guard.rebuild_from_sound_loads(lake, ITEM)
    actual = [
        (result.baseline_ds, result.n_missing, result.accepted) for result in results
    ]
    assert actual == [
        (None, None, True),
        (day(1), 3, False),
        (day(1), 5, False),
        (day(1), 1, True),
    ]
    assert_rows(
        lake.silver(ITEM).read(since=day(2)),
        ["id", "change_kind", "ds"],
        [("e", "deleted", day(4))],
    )


def test_rebuild_reverts_previously_merged_truncated_load(lake):
    write_silver_history(
        lake,
        [
            *[live_row(1, id=key) for key in "abc"],
            live_row(2, id="b", ds_deleted=day(2)),
        ],
    )
    write_bronze_loads(lake, {2: zip("a"), 3: [("a",), ("b", "Bo"), ("c",)]})
    results = guard.rebuild_from_sound_loads(lake, ITEM, day(2))
    assert [result.accepted for result in results] == [False, True]
    rebuilt_df = lake.silver(ITEM).read(since=day(2))
    assert_rows(
        rebuilt_df,
        ["id", "change_kind", "ds_first", "ds"],
        [("b", "modified", day(1), day(3))],
    )


def test_learned_rules_detect_injected_errors_with_exact_counts(lake):
    invalid_load = make_valid_load()
    for n in range(3):
        invalid_load[n][0] = 199
        invalid_load[10 + n][1] = f"{n:014}"
        invalid_load[20 + n][2] = "C"
        invalid_load[30 + n][3] = None
        invalid_load[40 + n][3] = -1
    write_bronze_loads(
        lake, {1: make_valid_load(), 2: make_valid_load(), 3: invalid_load}, CONTACT
    )

    assert quality.check_learned_rules(lake, CONTACT, day(2)).filter("broken").isEmpty()
    assert_rows(
        quality.check_learned_rules(lake, CONTACT).filter("broken"),
        ["column_name", "rule_name", "n_failed"],
        [
            ("id", "unique", 4),
            ("email", "make_up", 3),
            ("grade", "known_value", 3),
            ("pay", "not_null", 3),
            ("pay", "in_range", 3),
        ],
    )


@pytest.mark.parametrize(("n_nulls_earlier", "verdicts"), [(10, [(False,)]), (100, [])])
def test_not_null_rule_tolerates_historical_rate_and_is_skipped_for_frequent_nulls(
    lake, n_nulls_earlier, verdicts
):
    def with_null_pay(n_nulls: int) -> list[list]:
        return [row[:3] if row[0] < n_nulls else row for row in make_valid_load()]

    write_bronze_loads(
        lake,
        {1: with_null_pay(n_nulls_earlier), 2: make_valid_load(), 3: with_null_pay(12)},
        CONTACT,
    )
    results_df = quality.check_learned_rules(lake, CONTACT)
    assert_rows(
        results_df.filter("column_name = 'pay' AND rule_name = 'not_null'"),
        ["broken"],
        verdicts,
    )


def test_detects_violations_after_empty_load_and_in_high_cardinality_columns(lake):
    valid_load = [[n, f"p{n:04}@x.example", f"G{n:04}", 100] for n in range(5000)]
    invalid_load = [
        [n, email, f"X{n:04}", -1] if n < 40 else [n, email, *rest]
        for n, email, *rest in valid_load
    ]
    write_bronze_loads(
        lake, {1: valid_load, 2: valid_load[:4000], 3: [], 4: invalid_load}, CONTACT
    )
    violations_df = quality.check_learned_rules(lake, CONTACT).filter("broken")
    expected = [("grade", "known_value", 40), ("pay", "in_range", 40)]
    assert_rows(violations_df, ["column_name", "rule_name", "n_failed"], expected)


def test_summary_is_recomputed_for_overwritten_load(lake):
    write_bronze_loads(lake, {1: zip("a"), 2: zip("a"), 3: zip("a")})
    quality.summarise_new_loads(lake, ITEM)
    write_bronze_loads(lake, {2: zip("abcdefgh"), 3: []})
    assert quality.summarise_new_loads(lake, ITEM) == [day(2), day(3)]
    assert_rows(
        quality.load_summaries_table(lake, ITEM).read(),
        ["ds", "n_rows"],
        [(day(1), 1), (day(2), 8)],
    )
