"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Texts are duplicates if their *content* (the text with ASCII whitespace removed) is identical. Null text is
treated as empty. The duplicate with the most code points is kept, with ties broken by smallest id, nulls last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    from_json,
    inline,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from varve.llm.cuckoo import CuckooFilter, RefCountedFilter
from varve.llm.rows import (
    get_first_row_per_group,
    materialize_keys,
    pack_rows,
    split_by_keys,
    sanitize_text,
)
from varve.operators.skew import lookup_join
from varve.sources.scratch import materialize

# A task loads one bucket at a time, and this many digests use about 100 MB of memory.
DIGESTS_PER_BUCKET = 500_000

_FILTER_SCHEMA = "bucket long, slots binary, digests array<long>, counts array<long>"


@dataclass(frozen=True)
class DuplicateIndex:
    """Index of document content, with one cuckoo filter per bucket of 64-bit content digests.

    The filters operate on digests only. Content is compared only for filter hits, and this check ensures
    that false positives and hash collisions never mark different texts as duplicates. Each update returns
    a new index and writes its filters to the shared folder; the previous index remains valid.
    """

    content: DataFrame
    filters: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame, capacity: int | None = None) -> DuplicateIndex:
        """Index ``docs`` with enough buckets for ``capacity`` documents, defaulting to the row count."""
        spark = docs.sparkSession
        capacity = docs.count() if capacity is None else capacity
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(n_partitions, capacity // DIGESTS_PER_BUCKET + 1)
        empty_filters = spark.range(0).select(
            inline(array(from_json(lit("{}"), _FILTER_SCHEMA)))
        )
        return cls(_extract_content(docs).limit(0), empty_filters, n_buckets).insert(
            docs
        )

    def insert(self, docs: DataFrame) -> DuplicateIndex:
        """Add documents. A filter that overflows is rebuilt at twice the size from its stored keys."""
        added = _extract_content(docs)
        return DuplicateIndex(
            self.content.unionByName(added),
            self._changed_filters(added, 1),
            self.n_buckets,
        )

    def delete(self, ids: DataFrame) -> DuplicateIndex:
        """Remove all documents whose ``doc_id`` appears in ``ids``. Unknown ids are ignored."""
        ids = ids.select("doc_id").distinct()
        deleted, remaining = (
            lookup_join(self.content, ids, ["doc_id"], how)
            for how in ("left_semi", "left_anti")
        )
        return DuplicateIndex(
            remaining, self._changed_filters(deleted, -1), self.n_buckets
        )

    def contains(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``known`` flag indicating whether its content is indexed."""
        queries = _extract_content(docs)
        hits = materialize_keys(
            self._by_bucket(queries.select("digest").distinct())
            .cogroup(self.filters.select("bucket", "slots").groupBy("bucket"))
            .applyInArrow(_probe_bucket_filter, "digest long")
        )
        indexed = lookup_join(self.content, hits, ["digest"]).selectExpr(
            "digest", "content", "true AS known"
        )
        joined = lookup_join(
            _mask_unmatched_content(queries, hits),
            indexed.distinct(),
            ["digest", "content"],
            "left",
        )
        return joined.select("doc_id", col("known").isNotNull().alias("known"))

    def repeated_digests(self) -> DataFrame:
        """Return the digests shared by more than one indexed row."""
        digest_counts = self.filters.select(inline(arrays_zip("digests", "counts")))
        return digest_counts.filter("counts > 1").select(col("digests").alias("digest"))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row."""
        hashed = self.content.withColumn("text_sha256", sha2("content", 256))
        rows = materialize(
            _mask_unmatched_content(hashed, materialize_keys(self.repeated_digests()))
        )
        sort_key = struct(-col("n_chars"), col("doc_id").isNull(), "doc_id")
        verified_groups = (
            rows.filter(col("content").isNotNull())
            .groupBy("digest", "text_sha256", "content")
            .agg(F.min(sort_key).alias("best"), count("*").alias("n_rows"))
            .select("text_sha256", "best", "n_rows")
        )
        canonical_key = coalesce("best", sort_key)
        return lookup_join(
            rows.drop("content"), verified_groups, ["text_sha256"], "left"
        ).select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("n_rows", lit(1)).alias("group_size"),
            canonical_key.eqNullSafe(sort_key).alias("kept"),
            "text_sha256",
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder, with content range-partitioned and sorted by bucket and digest."""
        # Include doc_id to spread the rows of a heavily duplicated text across several files.
        partition_keys = [_bucket_id(self.n_buckets), "digest", "doc_id"]
        content = self.content.repartitionByRange(*partition_keys).sortWithinPartitions(
            *partition_keys
        )
        content.write.parquet(f"{folder}/content")
        self.filters.write.parquet(f"{folder}/filters")
        metadata = self.filters.sparkSession.range(1).select(
            lit(self.n_buckets).alias("n_buckets")
        )
        metadata.write.parquet(f"{folder}/size")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DuplicateIndex:
        """Load a saved index."""
        content, filters = (
            spark.read.parquet(f"{folder}/{part}") for part in ("content", "filters")
        )
        return cls(
            content, filters, spark.read.parquet(f"{folder}/size").first().n_buckets
        )

    def _changed_filters(self, rows: DataFrame, sign: int) -> DataFrame:
        changes = rows.select("digest").mapInArrow(
            _count_digests_per_batch, "digest long, n_rows long"
        )
        deltas = self._by_bucket(changes.withColumn("n_rows", col("n_rows") * sign))
        return materialize(
            deltas.cogroup(self.filters.groupBy("bucket")).applyInArrow(
                _update_bucket_filter, _FILTER_SCHEMA
            )
        )

    def _by_bucket(self, digests: DataFrame) -> GroupedData:
        return digests.withColumn("bucket", _bucket_id(self.n_buckets)).groupBy(
            "bucket"
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content's ``text_sha256``.

    Every row is reported and counted, including dropped rows. Null, empty and blank texts form one group.
    Rows in a group that tie on length and id, such as identical rows, get the same result. Texts are
    compared without truncation, other columns are ignored, and empty input produces empty output.
    """
    return DuplicateIndex.of(docs).groups()


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by content, keeping exactly one row per group even if that row appears more than once."""
    # Content is as large as the text, so exclude it from the join and recompute it for the hits.
    rows = _pack_with_content(docs).select("row", "digest")
    hits, unique_rows = split_by_keys(
        rows, DuplicateIndex.of(docs).repeated_digests(), "digest"
    )
    order_by = [desc("n_chars"), asc_nulls_last("row.doc_id")]
    deduplicated = get_first_row_per_group(
        _pack_with_content(hits.select("row.*")), ["digest", "content"], order_by
    )
    return unique_rows.select("row.*").union(deduplicated)


def _remove_whitespace() -> Column:
    # Literal replacements operate on bytes and are several times faster than a single regex.
    text = sanitize_text()
    for char in whitespace:
        text = replace(text, lit(char))
    return text


def _digest() -> Column:
    return xxhash64("content")


def _bucket_id(n_buckets: int) -> Column:
    return pmod("digest", lit(n_buckets))


def _extract_content(docs: DataFrame) -> DataFrame:
    rows = _pack_with_content(docs.select("doc_id", "text"))
    return rows.select("row.doc_id", "n_chars", "content", "digest")


def _pack_with_content(docs: DataFrame) -> DataFrame:
    rows = pack_rows(
        docs, n_chars=length(sanitize_text()), content=_remove_whitespace()
    )
    return rows.withColumn("digest", _digest())


def _mask_unmatched_content(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Set ``content`` to null unless the digest is in ``hits``, so only matched text is passed downstream."""
    flagged = rows.join(hits.withColumn("hit", lit(True)), "digest", "left")
    return flagged.withColumn("content", when(col("hit"), col("content"))).drop("hit")


def _count_digests_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate digest counts per batch so that a heavily duplicated text does not skew its bucket."""
    for batch in batches:
        yield pa.record_batch(
            batch["digest"].value_counts().flatten(), ["digest", "n_rows"]
        )


def _update_bucket_filter(
    bucket: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    bucket_filter = RefCountedFilter()
    for row in stored.to_pylist():
        bucket_filter = RefCountedFilter(
            row["slots"], dict(zip(row["digests"], row["counts"]))
        )
    # Apply changes in a deterministic order so that a retried task builds the same filter.
    changes = changes.sort_by("digest")
    for digest, n_rows in zip(
        changes["digest"].to_pylist(), changes["n_rows"].to_pylist()
    ):
        if n_rows > 0:
            bucket_filter.insert(digest, n_rows)
        else:
            bucket_filter.delete(digest, -n_rows)
    return pa.table(
        {
            "bucket": [bucket[0].as_py()],
            "slots": [bucket_filter.filter.slots.tobytes()],
            "digests": pa.array([list(bucket_filter.counts)], pa.list_(pa.int64())),
            "counts": pa.array(
                [list(bucket_filter.counts.values())], pa.list_(pa.int64())
            ),
        }
    )


def _probe_bucket_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    bucket_filter = (
        CuckooFilter(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.empty()
    )
    hits = [digest for digest in asked["digest"].to_pylist() if digest in bucket_filter]
    return pa.table({"digest": pa.array(hits, pa.int64())})
