"""Test CSV ingestion from landing to bronze. The malformed lines are synthetic."""

from decimal import Decimal

import pytest

from tests.items import ITEM, day, write_landing_file, list_data_files
from tests.results import assert_rows
from varve import Entity, Field
from varve.errors import InvalidDay, MissingLoad, RejectedFile, UnknownEntity
from varve.jobs import onboard
from varve.jobs.ingest import ingest_day, ingest_landed
from varve.sources.landing import LandedFile, with_line_numbers
from varve.sources.location import MAX_LINE_BYTES, Location

HEADER = "id,owner,price\n"


@pytest.mark.parametrize(("mark", "line_end"), [("", "\n"), ("﻿", "\r\n"), ("", "\r")])
def test_every_line_is_ingested_or_quarantined(lake, mark, line_end):
    lines = [
        "price,id,note,owner",
        '1.5,007,new," Ann, ""A"""',
        ",,,",
        'x,b,,"',
        "",
        "1e3,c,,Cy",
    ]
    write_landing_file(lake, 1, mark + line_end.join(lines) + line_end)
    ingest_day(lake, ITEM, "2024-01-01")

    assert_rows(
        lake.bronze(ITEM).read().filter("row_hash IS NOT NULL"),
        [*ITEM.columns, "ds_first", "ds_deleted", "ds"],
        [
            ("007", ' Ann, "A"', Decimal("1.50"), day(1), None, day(1)),
            (None, None, None, day(1), None, day(1)),
        ],
    )
    assert_rows(
        lake.quarantined_lines(ITEM).read(),
        ["line", "reason", "bad_column"],
        [
            ('x,b,,"', "quoting", None),
            ("", "field_count", None),
            ("1e3,c,,Cy", "bad_value", "price"),
        ],
    )
    undeclared_df = lake.undeclared(ITEM).read()
    assert_rows(
        undeclared_df,
        ["entity_id", "column_name", "field_value"],
        [("007", "note", "new")],
    )


def test_redelivery_overwrites_only_its_partition(lake):
    write_landing_file(lake, 1, HEADER + "a,Ann,1\n")
    write_landing_file(lake, 2, "id,owner,price,note\na,Ann,2,x\nbroken\n")
    ingest_landed(lake, ITEM)
    first_day_files = list_data_files(lake.bronze(ITEM), 1)

    write_landing_file(lake, 2, HEADER + "b,Bo,3\n")
    write_landing_file(lake, 2, "id,owner\nc,Cy\n")
    ingest_day(lake, ITEM, day(2))
    assert_rows(lake.bronze(ITEM).read(), ["id", "ds"], [("a", day(1)), ("b", day(2))])
    assert (
        lake.quarantined_lines(ITEM).read().isEmpty()
        and lake.undeclared(ITEM).read().isEmpty()
    )

    write_landing_file(lake, 2, HEADER)
    ingest_day(lake, ITEM, day(2))
    assert_rows(lake.bronze(ITEM).read(), ["id"], [("a",)])
    assert lake.bronze(ITEM).days() == [day(1), day(2)]
    assert list_data_files(lake.bronze(ITEM), 1) == first_day_files


@pytest.mark.parametrize(
    ("text", "strict"),
    [
        ("id,owner\na,Ann\n", False),
        ("id,id,owner,price\n", False),
        ("", False),
        (HEADER + "a\n", True),
    ],
)
def test_rejected_file_writes_nothing(lake, text, strict):
    write_landing_file(lake, 1, text)
    with pytest.raises(RejectedFile):
        ingest_day(lake, ITEM, day(1), strict=strict)
    assert not lake.bronze(ITEM).days() and not lake.quarantined_lines(ITEM).days()


@pytest.mark.parametrize(
    ("entity", "when", "error"),
    [
        ("site", "2024-01-01", UnknownEntity),
        ("employee", "2024-13-01", InvalidDay),
        ("employee", "2024-01-01", MissingLoad),
    ],
)
def test_rejects_invalid_arguments(lake, entity, when, error):
    with pytest.raises(error):
        ingest_day(lake, entity, when)


def test_optional_and_renamed_columns_follow_entity_definition(lake):
    entity = ITEM.amended(
        owner={"optional": True}, price={"source_name": "List.Price `EUR`"}
    )
    write_landing_file(lake, 1, "List.Price `EUR`,id\n2,a\n")
    ingest_day(lake, entity, day(1))
    assert_rows(lake.bronze(entity).read(), entity.columns, [("a", None, Decimal(2))])


def test_preserves_line_order_across_input_splits(lake, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    write_landing_file(
        lake, 1, HEADER + "".join(f"a,Ann,{price}\n" for price in range(700))
    )
    ingest_day(lake, ITEM, day(1))
    assert len(list_data_files(lake.bronze(ITEM))) > 4
    prices = [row.price for row in lake.bronze(ITEM).read().orderBy("row_id").collect()]
    assert prices == list(range(700))


def test_accepts_mixed_line_endings(lake):
    write_landing_file(lake, 1, "id,owner,price\r\na,,1\nb,,2\rc,,3\r\n\r\nd,,4")
    ingest_day(lake, ITEM, day(1))
    assert_rows(
        lake.bronze(ITEM).read(),
        ["row_id", "id"],
        [(1, "a"), (2, "b"), (3, "c"), (5, "d")],
    )
    assert_rows(lake.quarantined_lines(ITEM).read(), ["line_id", "line"], [(4, "")])


def test_rejects_file_when_first_line_exceeds_size_limit(lake, tmp_path):
    (tmp_path / "endless.csv").write_text(
        "id,owner,price," + "x" * 2 * MAX_LINE_BYTES + "\n"
    )
    with pytest.raises(RejectedFile):
        ingest_day(lake, ITEM, day(1), file=str(tmp_path / "endless.csv"))


def test_orders_part_files_by_name_and_quarantines_repeated_headers(
    lake, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    parts_dir = tmp_path / "parts ü 100%"
    parts_dir.mkdir()
    for name, prices in {
        "part-0": range(5),
        "part-1": range(5, 400),
        "part-2": range(400, 430),
    }.items():
        (parts_dir / name).write_text(
            HEADER + "".join(f"a,Ann,{price}\n" for price in prices) + HEADER
        )
    ingest_day(lake, ITEM, day(1), file=str(parts_dir))
    assert [
        row.price for row in lake.bronze(ITEM).read().orderBy("row_id").collect()
    ] == list(range(430))
    assert_rows(lake.quarantined_lines(ITEM).read(), ["line"], [(HEADER.strip(),)] * 3)
    numbered_df = with_line_numbers(
        LandedFile.at(Location(lake.spark, parts_dir), day(1)).lines()
    )
    assert [row.line_no for row in numbered_df.orderBy("line_id").collect()] == list(
        range(1, 434)
    )


def test_infers_entity_definition_from_sample_file(spark, tmp_path):
    file = tmp_path / "sites.csv"
    file.write_text("Site No,opened,ds,area\n1,2020-02-29,x,1.5\n2,,y,2\n")
    assert onboard.infer_entity(spark, "site", str(file)) == Entity(
        "site",
        [
            Field("site_no", "integer", key=True, source_name="Site No"),
            Field("opened", "date"),
            Field("source_ds", source_name="ds"),
            Field("area", "number"),
        ],
        file_pattern="sites.csv",
    )
