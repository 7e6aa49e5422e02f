"""Data lake layout: table locations and schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from varve import hr
from varve.entities import Entity, Registry
from varve.functions.compare import FINGERPRINT_TYPE
from varve.sources.frames import Schema
from varve.sources.history_table import HistoryTable
from varve.sources.landing import LandingZone
from varve.sources.ledger import Ledger
from varve.sources.location import Location
from varve.sources.stamps import fill_fingerprints, stamp_load
from varve.sources.tables import DayPartitionedTable
from varve.sources.versioned import VersionedStore

BaseReader = Callable[[Entity], DataFrame]
Table = TypeVar("Table", bound=DayPartitionedTable)

LAYERS = (
    "landing",
    "archive",
    "bronze",
    "quarantine",
    "silver",
    "gold",
    "quality",
    "state",
)

_METADATA_SCHEMA = {
    "row_hash": FINGERPRINT_TYPE,
    "ds_first": "date",
    "ds_deleted": "date",
    "ds": "date",
}


class Lake:
    """A catalog of tables under one root, each at ``<layer>/domain=<domain>/entity=<name>/ds=<day>``.

    Args:
        spark: the session that jobs run in.
        root: any directory that Spark can read and write.
        registry: the entities that jobs can reference by name.
        layers: path overrides for individual ``LAYERS``, such as a separate bucket for each.
        bronze_base: returns an entity's existing loads from outside this lake.
        silver_base: returns an entity's existing history from outside this lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: Registry = hr.REGISTRY,
        *,
        layers: Mapping[str, str] | None = None,
        bronze_base: BaseReader | None = None,
        silver_base: BaseReader | None = None,
    ):
        self.spark = spark
        self.root = root
        self.registry = registry
        default_paths = {layer: (Location(spark, root) / layer).uri for layer in LAYERS}
        self._layers = {**default_paths, **(layers or {})}
        self._bases = {"bronze": bronze_base, "silver": silver_base}
        self._tables: dict[tuple[str, Entity], DayPartitionedTable] = {}

    def entity(self, entity: Entity | str) -> Entity:
        """Resolve an entity name, raising an error if it is not registered."""
        return entity if isinstance(entity, Entity) else self.registry[entity]

    def entities(self, entities: Iterable[Entity | str] | None = None) -> list[Entity]:
        """Resolve multiple entity names, defaulting to all registered entities."""
        return [self.entity(entity) for entity in entities or self.registry]

    def landing(self, application: str) -> LandingZone:
        app_dir = f"app={application}"
        return LandingZone(
            self._layer("landing") / app_dir, self._layer("archive") / app_dir
        )

    def bronze(self, entity: Entity) -> DayPartitionedTable:
        """Return the table of daily full loads, typed but otherwise unmodified."""
        schema = {
            "row_id": "bigint",
            "file_id": "bigint",
            **entity.schema,
            **_METADATA_SCHEMA,
        }
        return self._main_table(
            "bronze", entity, schema, stamp_load, DayPartitionedTable
        )

    def undeclared(self, entity: Entity) -> DayPartitionedTable:
        """Return the table of values from source file columns not declared in the entity schema."""
        schema = {
            "line_id": "bigint",
            "column_no": "int",
            "entity_id": "string",
            "column_name": "string",
            "field_value": "string",
        }
        return self._side_table("bronze", "undeclared", entity, schema)

    def quarantined_lines(self, entity: Entity) -> DayPartitionedTable:
        """Return the table of raw lines rejected during bronze ingestion."""
        schema = {
            "line_id": "bigint",
            "file_id": "bigint",
            "reason": "string",
            "bad_column": "string",
            "line": "string",
        }
        return self._side_table("quarantine", "lines", entity, schema)

    def quarantined_rows(self, entity: Entity) -> DayPartitionedTable:
        """Return the table of bronze rows excluded from silver. Duplicates are stored once, with a count."""
        schema = {
            "row_id": "bigint",
            **entity.schema,
            "reason": "string",
            "n_copies": "bigint",
        }
        return self._side_table("quarantine", "rows", entity, schema)

    def checked_loads(self, entity: Entity) -> DayPartitionedTable:
        """Return the table of deduplicated bronze loads, with exactly one row per key and day."""
        return self._side_table(
            "bronze", "checked", entity, {"row_id": "bigint", **entity.schema}
        )

    def silver(self, entity: Entity) -> HistoryTable:
        """Return the change history table: each day's added and modified rows, plus delete tombstones."""
        status_schema = {"change_kind": "string", "erased": "boolean"}
        schema = {
            "row_id": "bigint",
            **entity.schema,
            **status_schema,
            **_METADATA_SCHEMA,
        }
        table_factory = partial(
            HistoryTable,
            snapshot=self._folder(self._layer("state") / "snapshots", entity),
        )
        return self._main_table(
            "silver", entity, schema, fill_fingerprints, table_factory
        )

    def quarantined_history(self, entity: Entity) -> DayPartitionedTable:
        """Return the table of history rows that compaction removed for having a null key."""
        schema = {"reason": "string", **self.silver(entity).schema}
        return self._side_table("quarantine", "history", entity, schema)

    def quality(self, entity: Entity, name: str, schema: Schema) -> DayPartitionedTable:
        """Return a table of data quality metrics for each daily load."""
        return self._side_table("quality", name, entity, schema)

    def gold(self, domain: str, product: str) -> Location:
        return self._layer("gold") / f"domain={domain}" / f"product={product}"

    def ledger(self, entity: Entity) -> Ledger:
        return Ledger(self._folder(self._layer("state") / "ledger", entity))

    def store(self, name: str) -> VersionedStore:
        """Return the store of versioned tables that persists a job's state between runs."""
        return VersionedStore(self._layer("state") / name)

    def stores(self) -> list[VersionedStore]:
        """Return the stores that have a committed version."""
        stores = map(VersionedStore, self._layer("state").children())
        return [store for store in stores if store.latest()]

    def checkpoint(self, name: str) -> Location:
        """Return a stream's checkpoint location, which must stay colocated with the store of the same name."""
        return self._layer("state") / name / "checkpoint"

    def _main_table(
        self,
        layer: str,
        entity: Entity,
        schema: Schema,
        add_metadata: Callable,
        table_factory: Callable[..., Table],
    ) -> Table:
        """Return a cached table instance, so that its base data is scanned for distinct days only once."""
        if (layer, entity) not in self._tables:
            base_reader = self._bases[layer]
            self._tables[layer, entity] = table_factory(
                self._folder(self._layer(layer), entity),
                schema,
                base=base_reader and base_reader(entity),
                complete=partial(add_metadata, entity=entity),
                keeps_empty_days=True,
            )
        return self._tables[layer, entity]

    def _side_table(
        self, layer: str, name: str, entity: Entity, schema: Schema
    ) -> DayPartitionedTable:
        return DayPartitionedTable(
            self._folder(self._layer(layer) / name, entity), {**schema, "ds": "date"}
        )

    def _layer(self, layer: str) -> Location:
        return Location(self.spark, self._layers[layer])

    @staticmethod
    def _folder(parent: Location, entity: Entity) -> Location:
        return parent / f"domain={entity.domain}" / f"entity={entity.name}"
