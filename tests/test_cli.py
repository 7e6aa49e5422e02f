"""Test the CLI as a scheduler would invoke it."""

import inspect
import shlex
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.items import (
    ITEM,
    day,
    write_landing_file,
    history,
    live_row,
    loads,
    write_silver_history,
    write_bronze_loads,
    list_data_files,
)
from tests.results import assert_rows, collect_row_counts
from varve import Registry, cli
from varve.commands import COMMANDS
from varve.hr import EMPLOYEE
from varve.jobs.reports import current_report_table
from varve.plans.catalog import named_queries
from varve.streaming.changes import ServingTable


@pytest.fixture
def varve(lake) -> Callable[[str], int]:
    return lambda command: cli.main([*shlex.split(command), "--lake", lake.root])


@pytest.fixture
def items(tmp_path) -> str:
    """Write a registry file and return the CLI options that select the test entity from it."""
    (tmp_path / "registry.json").write_text(Registry([ITEM]).to_json())
    return f"--registry {tmp_path / 'registry.json'} --entity item"


@pytest.mark.parametrize("name", COMMANDS)
def test_every_required_parameter_has_an_option(name):
    parameters = list(inspect.signature(COMMANDS[name]).parameters.values())[1:]
    assert {p.name for p in parameters if p.default is p.empty} <= cli.OPTIONS.keys()


@pytest.mark.parametrize(
    ("page", "names"), [("README.md", COMMANDS), ("docs/queries.md", named_queries())]
)
def test_docs_list_every_command_and_query(page, names):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []


def test_pipeline_runs_end_to_end_on_synthetic_data(varve, lake, tmp_path):
    for day_number in (1, 2):
        assert (
            varve(f"rehearse --entity employee --date {day(day_number)} --rows 300")
            == 0
        )
        assert varve(f"rehearse --entity department --date {day(day_number)}") == 0
    assert varve("run") == 0
    assert varve(f"check --entity employee --date {day(2)} --strict") == 0
    assert varve("audit --entity employee --strict") == 0

    assert (
        varve(f"sql --statement 'SELECT * FROM employee' --target {tmp_path / 'staff'}")
        == 0
    )
    employees_df = lake.spark.read.parquet(str(tmp_path / "staff"))
    bronze_df = lake.bronze(EMPLOYEE).read(since=day(2))
    assert collect_row_counts(employees_df, *EMPLOYEE.columns) == collect_row_counts(
        bronze_df, *EMPLOYEE.columns
    )

    payroll = [
        (name, float(total))
        for name, total in bronze_df.groupBy("department").sum("salary").collect()
    ]
    assert_rows(current_report_table(lake).read(), ["name", "total_salary"], payroll)
    assert varve(f"update-report --date {day(2)}") == 0
    assert_rows(current_report_table(lake).read(), ["name", "total_salary"], payroll)


def test_named_query_dry_runs_job_without_modifying_lake(varve, lake, tmp_path):
    write_silver_history(
        lake, [live_row(1, employee_id="a"), live_row(2, employee_id="a")], EMPLOYEE
    )
    files_before = list_data_files(lake.silver(EMPLOYEE))
    assert (
        varve(
            f"query --query history_compaction --data {lake.root} --target {tmp_path / 'result'}"
        )
        == 0
    )
    assert_rows(lake.spark.read.parquet(str(tmp_path / "result")), ["ds"], [(day(1),)])
    assert list_data_files(lake.silver(EMPLOYEE)) == files_before


def test_consolidate_compacts_small_files(varve, lake, items):
    for key in "abc":
        lake.bronze(ITEM).append(loads(lake.spark, ITEM, {1: [(key,)]}))
    assert varve(f"consolidate {items} --date {day(1)}") == 0
    assert len(list_data_files(lake.bronze(ITEM))) == 1
    assert_rows(lake.bronze(ITEM).read(), ["id"], zip("abc"))


def test_supports_registry_defined_entity_and_layer_root_override(
    varve, lake, items, tmp_path
):
    write_landing_file(lake, 1, "id,owner,price\na,,1\n")
    options = f"{items} --date {day(1)} --root silver={tmp_path / 'elsewhere'}"
    assert [
        varve(f"{command} {options}")
        for command in ("ingest", "merge", "check --strict")
    ] == [0, 0, 1]
    assert_rows(
        lake.spark.read.parquet(str(tmp_path / "elsewhere")),
        ["entity", "id"],
        [("item", "a")],
    )


def test_truncated_load_fails_check_before_merge(varve, lake, items, capsys):
    write_silver_history(lake, [live_row(1, id=key) for key in "abcd"])
    write_bronze_loads(lake, {2: [("a", "Ann", 1)]})
    assert varve(f"check {items} --date {day(2)} --strict") == 1
    assert "lacks 3 of the keys in silver (75%)" in capsys.readouterr().out


def test_superseded_directories_are_listed_but_not_deleted(varve, lake, items, capsys):
    write_silver_history(lake, [live_row(1, id="a")])
    for day_number in range(1, 6):
        assert varve(f"update-current {items} --date {day(day_number)}") == 0
    assert varve("superseded") == 0
    listed_dirs = {
        path.name
        for path in map(Path, capsys.readouterr().out.split())
        if path.exists()
    }
    assert listed_dirs == {
        part.folder for part in lake.store("item_current").version(2).tables["current"]
    }


def test_stream_current_consumes_change_feed(varve, lake, items, tmp_path):
    history(lake.spark, ITEM, [live_row(1, id="a"), live_row(2, id="a")]).write.parquet(
        str(tmp_path / "feed")
    )
    assert varve(f"stream-current {items} --feed {tmp_path / 'feed'}") == 0
    assert_rows(ServingTable(lake, ITEM).read(), ["id", "ds"], [("a", day(2))])


def test_rejects_invalid_paths(varve, tmp_path):
    assert varve(f"export --entity employee --date {day(1)} --target {tmp_path}") == 1
    assert varve(f"describe --name site --file {tmp_path / 'nothing'}") == 1
    assert varve(f"migrate --entity employee --source {tmp_path / 'nothing'}") == 1


def test_invalid_arguments_produce_error_message_and_exit_code(varve, capsys):
    assert varve("merge --entity site --date 2024-01-01") == 1
    assert "unknown entity 'site'" in capsys.readouterr().err
    for command in (
        "merge --entity employee --date 2024-02-30",
        "report",
        "run --root platinum=/x",
    ):
        with pytest.raises(SystemExit, match="2"):
            varve(command)
