"""Test that jobs need only an entity definition, even with unusual column names, types and keys."""

import pytest

from tests.items import day, write_landing_file
from tests.results import assert_rows, collect_row_counts
from varve import Entity, Field
from varve.jobs import guard, maintenance, privacy, quality
from varve.jobs.chain import run_landed_days
from varve.jobs.export import export_day
from varve.jobs.merge import merge_day, rebuild_history

ORDER_LINE = Entity(
    "order_line",
    (
        Field("order", "integer", key=True),
        Field("from", "date", key=True),
        Field("count", "number"),
        Field("value", "money", personal=True),
        *[
            Field(name, optional=True)
            for name in ("select", "idle", "days", "current_date")
        ],
    ),
)
MEMBERSHIP = Entity("membership", ORDER_LINE.fields[:2])

HEADER = "order,from,count,value\n"


@pytest.mark.parametrize(
    ("entity", "edits", "exported"),
    [
        (ORDER_LINE, [(1, "modified")], "1,2024-02-29,2.5,3.00,,,,"),
        (MEMBERSHIP, [], "1,2024-02-29"),
    ],
    ids=["keywords", "only_a_key"],
)
def test_processes_custom_entity_end_to_end(lake, tmp_path, entity, edits, exported):
    write_landing_file(
        lake, 1, HEADER + "1,2024-02-29,1.5,3\n2,2024-02-29,,\n1,,,\n", entity
    )
    write_landing_file(lake, 2, HEADER + "01,2024-02-29,2.5,3.0\n", entity)
    run_landed_days(lake, [entity])
    silver = lake.silver(entity)
    assert_rows(
        silver.read(since=day(2)), ["order", "change_kind"], [(2, "deleted"), *edits]
    )

    expected_history = collect_row_counts(
        silver.read(), *entity.columns, "change_kind", "ds"
    )
    for job in (merge_day, rebuild_history):
        job(lake, entity, day(2))
    maintenance.compact(lake, entity)
    assert (
        collect_row_counts(silver.read(), *entity.columns, "change_kind", "ds")
        == expected_history
    )

    (check_result,) = guard.check_completeness_against_silver(lake, entity, day(2))
    assert (check_result.n_missing, check_result.accepted) == (1, False)
    quality.check_loads(lake, entity, day(2))
    assert (
        quality.rule_results_table(lake, entity).read().filter("NOT passed").isEmpty()
    )
    assert privacy.erase_leavers(lake, entity, day(92)) == [day(1), day(2)]
    assert_rows(
        export_day(lake, entity, day(2), str(tmp_path / "export")),
        ["line"],
        [(exported,)],
    )
