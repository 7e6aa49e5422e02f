"""Test point-in-time joins of facts to entity versions, and restatement when silver changes."""

import pytest

from tests.items import (
    ITEM,
    day,
    make_df,
    tombstone_row,
    history,
    live_row,
    write_silver_history,
    write_bronze_loads,
)
from tests.results import assert_rows, collect_row_counts
from varve.errors import InvalidEntityDefinition
from varve.jobs import late, privacy
from varve.jobs.catch_up import catch_up
from varve.jobs.facts import FactDefinition, FactTable

SALES = FactDefinition("sales", ITEM, ["sale_no"], ["id"], "sold_on")
SCHEMA = {"sale_no": "int", "id": "string", "sold_on": "date"}
HISTORY_ROWS = [
    live_row(2, id="a", owner="Lost"),
    live_row(2, id="a", owner="Ann"),
    tombstone_row(4, id="a"),
    live_row(4, id="b", owner="Bo"),
]


def test_each_fact_gets_as_of_version_or_unmatched_reason(spark):
    sales = [(n, "a", day(n)) for n in range(1, 6)] + [
        (6, "b", day(99)),
        (7, "B", day(4)),
        (8, None, day(4)),
    ]
    facts_df = make_df(spark, SCHEMA, [*sales, (9, "b")]).withColumnRenamed(
        "id", "article"
    )
    definition = FactDefinition("sales", ITEM, ["sale_no"], ["article"], "sold_on")
    result_df = definition.with_versions(facts_df, history(spark, ITEM, HISTORY_ROWS))
    assert [(row.status, row.owner) for row in sorted(result_df.collect())] == [
        ("too_early", None),
        *[("matched", "Ann")] * 2,
        *[("deleted", None)] * 2,
        ("matched", "Bo"),
        ("unknown", None),
        *[("incomplete", None)] * 2,
    ]
    with pytest.raises(InvalidEntityDefinition, match="price"):
        definition.with_versions(
            facts_df.withColumnRenamed("sale_no", "price"),
            history(spark, ITEM, HISTORY_ROWS),
        )


def test_restated_facts_match_full_recompute_after_new_and_rewritten_partitions(lake):
    write_silver_history(lake, HISTORY_ROWS)
    sales = [
        (1, "a", day(3)),
        (2, "a", day(6)),
        (3, "b", day(5)),
        (4, "b", day(6)),
        (5, "c", day(1)),
    ]
    facts_df = make_df(lake.spark, SCHEMA, sales)
    table = FactTable(lake, SALES)
    table.add(facts_df.union(facts_df))

    def assert_restates(expected: list[tuple]) -> None:
        assert_rows(
            FactTable(lake, SALES).restate(),
            ["sale_no", "change_kind", "changed_columns"],
            expected,
        )
        assert collect_row_counts(table.read()) == collect_row_counts(
            SALES.with_versions(facts_df, lake.silver(ITEM).read())
        )

    write_bronze_loads(lake, {3: [("a", "Al", 1)], 6: [("a", "Ann"), ("c", "Cy")]})
    catch_up(lake, ITEM)
    assert_restates([(2, "gained", None), (4, "lost", None)])
    late.splice_day(lake, ITEM, day(3))
    assert_restates([(1, "modified", "owner,price")])
    latest_version = lake.store("sales_facts").latest()
    assert_restates([])
    assert lake.store("sales_facts").latest() == latest_version


def test_erasure_propagates_to_stored_facts(lake):
    write_silver_history(lake, HISTORY_ROWS)
    table = FactTable(lake, SALES)
    table.add(make_df(lake.spark, SCHEMA, [(1, "a", day(3)), (2, "b", day(4))]))
    privacy.erase_leavers(lake, ITEM, day(200))
    assert_rows(
        table.read(),
        ["sale_no", "status", "owner"],
        [(1, "matched", None), (2, "matched", "Bo")],
    )
