from datetime import date

import pytest

from tests.items import ITEM
from varve import Entity, Field, Registry, hr
from varve.days import resolve_as_of_days, parse_day
from varve.errors import InvalidDay, InvalidEntityDefinition, UnknownEntity


@pytest.mark.parametrize(
    "text", ["2023-02-29", "2024-1-1", "20240101", "2024-01-01 ", "", None]
)
def test_parse_day_rejects_invalid_dates_and_formats(text):
    with pytest.raises(InvalidDay):
        parse_day(text)


def test_day_resolves_to_latest_load_on_or_before_it():
    days = [date(2024, 1, day_number) for day_number in range(1, 6)]
    as_of_days = resolve_as_of_days(days, [days[3], days[1]])
    assert as_of_days == {
        days[1]: days[1],
        days[2]: days[1],
        days[3]: days[3],
        days[4]: days[3],
    }


@pytest.mark.parametrize(
    "describe",
    [
        lambda: Entity("keyless", [Field("a")]),
        lambda: Entity("twice", [Field("a", key=True), Field("a")]),
        lambda: Entity(
            "one_header", [Field("a", key=True), Field("b", source_name="a")]
        ),
        lambda: Entity("../outside", [Field("a", key=True)]),
        lambda: Field("ds"),
        lambda: Field("previous_price"),
        lambda: Field("a", "float"),
        lambda: Field("a", key=True, optional=True),
        lambda: Field("a", references="nowhere"),
        lambda: ITEM.amended(colour={"optional": True}),
        lambda: Registry([ITEM, ITEM]),
        lambda: Registry.from_json('[{"name": "a", "fields": [{"title": "b"}]}]'),
    ],
)
def test_rejects_invalid_entity_definition(describe):
    with pytest.raises(InvalidEntityDefinition):
        describe()


def test_registry_lookup_is_case_insensitive_and_rejects_unknown_entities():
    assert hr.REGISTRY["Employee"] is hr.EMPLOYEE
    with pytest.raises(UnknownEntity, match="employee, department"):
        hr.REGISTRY["site"]


def test_registry_round_trips_through_json():
    evolved_entity = ITEM.with_field(
        Field("colour", optional=True, source_name="Col.", since="2024-05-01")
    )
    entities = [*hr.REGISTRY, evolved_entity]
    assert list(Registry.from_json(Registry(entities).to_json())) == entities


def test_header_validation_reports_missing_and_duplicate_columns():
    assert ITEM.header_faults(["price", "extra", "id", "owner"]) == []
    assert ITEM.header_faults(["id", "id", "Owner", "price"]) == [
        "id is repeated",
        "owner is missing",
    ]
    assert ITEM.amended(owner={"optional": True}).header_faults(["id", "price"]) == []


def test_added_column_is_not_expected_before_effective_date():
    evolved_entity = ITEM.with_field(Field("colour", since="2024-05-01"))
    assert evolved_entity.on(date(2024, 4, 30)) == ITEM
    assert evolved_entity.on(date(2024, 5, 1)) == evolved_entity


def test_file_pattern_matches_full_file_name():
    entity = Entity("site", [Field("id", key=True)], file_pattern="site.*.csv")
    names = ["site.7.csv", "site..csv", "siteX7.csv", "site.7.csv.tmp"]
    assert [entity.owns(name) for name in names] == [True, True, False, False]
