"""Tests for compaction, retention, privacy, the current table, export and migration."""

import csv
import hashlib
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.items import (
    ITEM,
    day,
    tombstone_row,
    live_row,
    write_silver_history,
    write_bronze_loads,
    list_data_files,
)
from tests.results import assert_rows, collect_row_counts
from varve.hr import EMPLOYEE
from varve.jobs import maintenance, privacy
from varve.jobs.catch_up import catch_up
from varve.jobs.current_table import CurrentTable
from varve.jobs.export import export_day
from varve.jobs.ingest import ingest_day
from varve.jobs.merge import rebuild_history
from varve.jobs.migrate import migrate
from varve.operators.audits import find_integrity_violations
from varve.plans.upkeep import history_repair
from varve.sources.versioned import VersionedStore


def test_compaction_removes_no_op_changes_and_is_idempotent(lake):
    owners = {1: "Ann", 2: "Ann", 3: "Al", 4: "Ann"}
    updates = [
        live_row(day_number, id="a", owner=owner)
        for day_number, owner in owners.items()
    ]
    write_silver_history(
        lake,
        [
            *updates,
            tombstone_row(5, id="a"),
            tombstone_row(6, id="a"),
            live_row(2, owner="Nobody"),
        ],
    )
    unaffected_files = list_data_files(lake.silver(ITEM), 1, 3, 4, 5)
    for _ in range(2):
        maintenance.compact(lake, ITEM)
        assert list_data_files(lake.silver(ITEM), 1, 3, 4, 5) == unaffected_files
        assert_rows(
            lake.silver(ITEM).read(),
            ["ds"],
            [(day(day_number),) for day_number in (1, 3, 4, 5)],
        )
        assert_rows(lake.quarantined_history(ITEM).read(), ["owner"], [("Nobody",)])


def test_repair_fixes_integrity_violations_and_preserves_values(lake):
    misdated_rows = [
        live_row(1, id="a", owner="Ann", ds_first=day(7)),
        live_row(2, id="a", ds_deleted=day(1)),
    ]
    duplicate_rows = [
        live_row(4, id="a", owner="Lost"),
        live_row(4, id="a", owner="Al"),
    ]
    write_silver_history(
        lake,
        [
            *misdated_rows,
            tombstone_row(3, id="a"),
            *duplicate_rows,
            live_row(4, owner="Nobody"),
        ],
    )
    maintenance.repair(lake, ITEM)
    assert find_integrity_violations(lake.silver(ITEM).read(), ITEM).isEmpty()
    assert_rows(
        lake.silver(ITEM).read(),
        ["owner", "ds_first", "ds_deleted"],
        [("Ann", day(1), None), (None, day(1), day(2)), ("Al", day(4), None)],
    )


def test_repaired_edge_case_history_passes_audit(spark, extracts):
    assert find_integrity_violations(
        history_repair(spark, extracts["odd"]), EMPLOYEE
    ).isEmpty()


def test_repair_preserves_earlier_ds_first_only_for_expired_history(lake):
    write_silver_history(lake, [live_row(3, id="expired"), live_row(5, id="wrong")])
    maintenance.repair(lake, ITEM, cutoff=day(4))
    assert_rows(
        lake.silver(ITEM).read(),
        ["id", "ds_first"],
        [("expired", day(1)), ("wrong", day(5))],
    )


def test_current_table_stores_batch_as_patch(lake):
    write_silver_history(
        lake,
        [
            *[live_row(1, id=str(n), owner="Ann") for n in range(500)],
            tombstone_row(2, id="7", owner="Ann"),
        ],
    )
    for day_number in (1, 2):
        CurrentTable(lake, ITEM).merge_until(day(day_number))
    store = lake.store("item_current")
    base, patch = store.latest().tables["current"]
    assert store.version(1).tables["current"] == [base]
    assert_rows(
        store.read([patch]), ["id", "owner", "last_action"], [("7", None, "delete")]
    )
    assert CurrentTable(lake, ITEM).read().count() == 499


def test_expire_does_not_rewrite_retained_partitions(lake):
    pre_cutoff_rows = [
        live_row(1, id="a"),
        live_row(1, id="b"),
        live_row(2, id="a"),
        tombstone_row(2, id="b"),
    ]
    write_silver_history(lake, [*pre_cutoff_rows, live_row(3, id="a")])
    retained_files = list_data_files(lake.silver(ITEM), 3)
    for _ in range(2):
        maintenance.expire(lake, ITEM, day(3))
        assert_rows(
            lake.silver(ITEM).read(), ["id", "ds"], [("a", day(2)), ("a", day(3))]
        )
    assert list_data_files(lake.silver(ITEM), 3) == retained_files


def test_erasure_removes_pii_from_silver_files(lake):
    deleted_key_rows = [
        live_row(1, id="a", owner="Ann", price=5),
        tombstone_row(2, id="a", owner="Ann", price=5),
    ]
    reinserted_key_rows = [
        tombstone_row(2, id="b", owner="Bo"),
        live_row(3, id="b", owner="Bo"),
    ]
    write_silver_history(
        lake,
        [*deleted_key_rows, *reinserted_key_rows, tombstone_row(4, id="c", owner="Cy")],
    )
    silver = lake.silver(ITEM)
    unaffected_files = list_data_files(silver, 3, 4)
    old_hashes = collect_row_counts(
        silver.read().filter("id = 'a'").select("row_hash.*")
    )

    assert privacy.erase_leavers(lake, ITEM, day(92)) == [day(1), day(2)]
    owners = {
        owner
        for file in list_data_files(silver)
        for owner in pq.read_table(file)["owner"].to_pylist()
    }
    assert owners == {None, "Bo", "Cy"}
    assert not old_hashes & collect_row_counts(silver.read().select("row_hash.*"))
    assert_rows(
        silver.read().filter("erased"), ["id", "price"], [("a", Decimal(5))] * 2
    )
    assert list_data_files(silver, 3, 4) == unaffected_files
    assert privacy.erase_leavers(lake, ITEM, day(92)) == []


def test_rebuild_does_not_restore_pii_erased_from_bronze(lake):
    write_bronze_loads(
        lake, {1: [("a", "Anne"), ("a", "Ann"), ("b", "Bo")], 2: [("b", "Bo")]}
    )
    catch_up(lake, ITEM)
    privacy.erase_leavers(lake, ITEM, day(92), loads_too=True)
    assert_rows(lake.quarantined_rows(ITEM).read(), ["id", "owner"], [("a", None)])
    rebuild_history(lake, ITEM)
    assert_rows(
        lake.silver(ITEM).read(),
        ["id", "owner"],
        [("a", None), ("a", None), ("b", "Bo")],
    )


def test_masked_history_hashes_pii_and_drops_row_hash(lake):
    write_silver_history(lake, [live_row(1, id="a", owner="Ånn"), live_row(1, id="b")])
    privacy.publish_masked(lake, ITEM)
    masked_df = lake.spark.read.parquet(
        privacy.masked_history_table(lake, ITEM).location.uri
    )
    assert "row_hash" not in masked_df.columns
    assert_rows(
        masked_df,
        ["id", "owner"],
        [("a", hashlib.sha256("Ånn".encode()).hexdigest()), ("b", None)],
    )


def test_current_table_recovers_from_failed_commit_and_skips_merged_batches(
    lake, monkeypatch
):
    initial_rows = [live_row(1, id=key) for key in "abc"]
    write_silver_history(
        lake,
        [
            *initial_rows,
            live_row(2, id="a"),
            tombstone_row(2, id="b"),
            live_row(2, id="d"),
        ],
    )
    assert CurrentTable(lake, ITEM).merge_until(day(1))
    for file in list_data_files(lake.silver(ITEM), 1):
        file.write_text("merged already, so never read again")

    def fail_commit(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedStore, "commit", fail_commit)
        CurrentTable(lake, ITEM).merge_until(day(2))
    table = CurrentTable(lake, ITEM)
    assert_rows(table.read(), ["id"], zip("abc"))

    assert table.merge_until(day(2)) and not table.merge_until(day(2))
    assert_rows(
        table.read(),
        ["id", "last_action"],
        [("a", "update"), ("c", "initial"), ("d", "insert")],
    )


def test_export_writes_standard_csv_and_round_trips(lake, tmp_path):
    rows = [("a", ' Ånn, "A" \\', Decimal("-1.50")), ("b", None, None)]
    write_silver_history(
        lake,
        [
            *[live_row(1, **dict(zip(ITEM.columns, row))) for row in rows],
            tombstone_row(2, id="a"),
        ],
    )
    export_day(lake, ITEM, day(1), str(tmp_path / "export"))

    exported_rows = [
        tuple(record.values())
        for part in (tmp_path / "export").glob("part-*")
        for record in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    ]
    assert sorted(exported_rows) == [("a", ' Ånn, "A" \\', "-1.50"), ("b", "", "")]
    ingest_day(lake, ITEM, day(1), file=str(tmp_path / "export"), strict=True)
    assert_rows(lake.bronze(ITEM).read(), ITEM.columns, rows)


def test_empty_export_writes_header_only(lake, tmp_path):
    export_day(lake, ITEM, day(1), str(tmp_path / "export"))
    assert (
        "".join(part.read_text() for part in (tmp_path / "export").glob("[!._]*"))
        == "id,owner,price\n"
    )


def write_day_partition(root, day_number: int, **columns: list) -> None:
    partition_dir = root / f"year=2024/month=01/day={day_number:02}"
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), partition_dir / "part.parquet")


def test_migration_unifies_partitions_with_schema_drift(lake, tmp_path):
    write_day_partition(
        tmp_path / "old",
        1,
        id=[7],
        owner=["Ann"],
        price=[5],
        row_hash=[1],
        ds=["2024-01-01"],
    )
    write_day_partition(tmp_path / "old", 2, id=["x7", None], price=["5.25", None])
    migrate(str(tmp_path / "old"), lake.bronze(ITEM))
    assert_rows(
        lake.bronze(ITEM).read(),
        [*ITEM.columns, "ds"],
        [
            ("7", "Ann", Decimal(5), day(1)),
            ("x7", None, Decimal("5.25"), day(2)),
            (None, None, None, day(2)),
        ],
    )


def test_migration_aborts_on_invalid_cast_and_leaves_target_unchanged(lake, tmp_path):
    write_day_partition(tmp_path / "old", 1, id=["a"], price=["plenty"])
    with pytest.raises(Exception, match="price is not a decimal"):
        migrate(str(tmp_path / "old"), lake.bronze(ITEM))
    assert not lake.bronze(ITEM).days()
