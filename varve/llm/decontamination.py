"""Detect benchmark contamination with greedy string tiling, which is robust to reordered passages.

Words are case-insensitive alphanumeric sequences. A *seed* is the hash of ``min_match`` consecutive words.
Every tile consists of shared seeds, so each document is first reduced to an *excerpt*: the words covered
by seeds that may occur in the benchmark. The corpus is scanned once, and only excerpts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from varve.llm.rows import pack_rows, split_by_keys, text_hash_key, sanitize_text
from varve.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    to_list_array,
    concat_ranges,
    broadcast_model,
    to_struct_array,
)
from varve.llm.tiling import find_greedy_tiles
from varve.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    RollingHash,
    normalize_unicode,
    concat_utf8,
    split_words,
)
from varve.operators.skew import lookup_join, one_per
from varve.sources.scratch import materialize

# Cap the broadcast seed bitmap at 32 MB. If a huge benchmark saturates it, false positives only lengthen excerpts.
MAX_BITMAP_BITS = 1 << 28
# Approximate maximum number of words per group when tiling an excerpt's candidate items.
ITEM_WORDS_PER_GROUP = 1_000_000

_BITS_PER_SEED = 4096
# Sentinel for words omitted from an excerpt. Never matches a real word.
_GAP = 0
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if tiles of ``min_match`` or more words cover ``min_coverage`` of its words."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``leaks`` it contains from the benchmark (``item_id``, ``text``).

    Each leak holds the ``item_id``, its ``coverage`` and the ``spans`` of its tiles in the document. Leaks
    are sorted by descending coverage, then ascending id. Clean, null and empty texts have no leaks. Items
    that are null or shorter than ``min_match`` words never match, and duplicate items count once. Duplicate
    documents are reported individually, and long documents are not truncated. Ids may be null, other
    columns are ignored, and an empty benchmark produces no leaks.
    """
    scanned, leaks = _leaks_by_text(docs, benchmark, rule)
    sortable_leak = struct(
        -col("coverage"), struct("item_id", "coverage", "spans").alias("leak")
    )
    leaks_by_key = leaks.groupBy("key").agg(
        sort_array(collect_list(sortable_leak))["leak"].alias("leaks")
    )
    return lookup_join(
        scanned.select("doc_id", "key"), leaks_by_key, ["key"], "left"
    ).select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, including null texts and duplicate rows."""
    _, leaks = _leaks_by_text(docs, benchmark, rule)
    _, clean_rows = split_by_keys(
        pack_rows(docs, key=text_hash_key()), leaks.select("key").distinct(), "key"
    )
    return clean_rows.select("row.*")


def _leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents with their text ``key``, and the leaks with one row per key and item."""
    items = _items(benchmark, rule)
    n_words, min_covered_words = (
        items.agg(F.sum(size("words")), F.min("n_needed")).fillna(0).first()
    )
    bitmap = broadcast_model(docs.sparkSession, _build_seed_bitmap(items, n_words))
    excerpt = apply_text_udf(
        lambda texts: _extract_excerpts(
            texts, bitmap.value, rule.min_match, min_covered_words
        ),
        "seeds array<long>, words array<long>, starts array<long>, ends array<long>",
    )
    scanned = docs.select(
        "doc_id", text_hash_key().alias("key"), excerpt.alias("excerpt")
    )
    scanned = materialize(scanned.select("doc_id", "key", "excerpt.*"))
    excerpts = one_per(scanned.filter(size("words") > 0), ["key"], ["doc_id"]).drop(
        "doc_id"
    )

    text_seeds = excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
    candidates = (
        text_seeds.join(_select_candidate_seeds(items, text_seeds, rule), "seed")
        .select("key", "item")
        .distinct()
        .join(items, "item")
        .groupBy("key", pmod(xxhash64("item"), n_words // ITEM_WORDS_PER_GROUP + 1))
        .agg(collect_list(struct("item_id", "words")).alias("items"))
        .join(excerpts, "key")
        .select("key", "words", "starts", "ends", "items")
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"key binary, item_id {id_type}, coverage double, spans array<struct<start: long, end: long>>"
    return scanned, candidates.mapInArrow(partial(_tile_batches, rule=rule), schema)


def _items(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return matchable items with a surrogate key (``item``), words, seeds and minimum covered word count."""

    def tokenize_items(texts: pa.Array) -> pa.Array:
        words = split_words(
            *concat_utf8(normalize_unicode(texts)), PUNCTUATION_SPLIT_TABLE
        )
        n_seeds = np.maximum(np.diff(words.bounds) - rule.min_match + 1, 0)
        seeds = RollingHash(words.hashes).windows(rule.min_match)[
            concat_ranges(words.bounds[:-1], n_seeds)
        ]
        return to_struct_array(
            words=to_list_array(words.hashes.view(np.int64), words.bounds),
            seeds=to_list_array(seeds.view(np.int64), lengths_to_offsets(n_seeds)),
        )

    n_needed = greatest(floor(size("words") * rule.min_coverage), lit(rule.min_match))
    return materialize(
        benchmark.select("item_id", sanitize_text().alias("text"))
        .distinct()
        .select(
            "item_id",
            apply_text_udf(
                tokenize_items, "words array<long>, seeds array<long>"
            ).alias("split"),
        )
        .select("item_id", "split.*", monotonically_increasing_id().alias("item"))
        .filter(size("seeds") > 0)
        .withColumn("n_needed", n_needed)
    )


def _build_seed_bitmap(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a bitmap with bit ``seed % n_bits`` set for each benchmark seed."""
    n_bits = min(1 << ((n_seeds + 1) * _BITS_PER_SEED).bit_length(), MAX_BITMAP_BITS)
    nonzero_blocks = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftright(pmod("seed", n_bits), 6).alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _select_candidate_seeds(
    items: DataFrame, text_seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select seeds for each item such that every text it contaminates contains at least one of them.

    The seeds with the highest document frequency are pruned as long as they cover too few of the item's
    words to match. This stops a common phrase from joining every item and every document that contain it.
    """
    seed_frequencies = text_seeds.groupBy("seed").agg(count("*").alias("n_texts"))
    item_seeds = items.select(
        "item", "n_needed", posexplode(arrays_zip("words", "seeds")["seeds"])
    )
    item_seed_counts = lookup_join(
        item_seeds.withColumnRenamed("col", "seed"), seed_frequencies, ["seed"], "left"
    )

    item_window = Window.partitionBy("item")
    max_seed_frequency = F.max("n_texts").over(
        item_window.orderBy("pos").rowsBetween(1 - rule.min_match, 0)
    )
    is_cutoff_row = row_number().over(item_window.orderBy(desc("commonest"))) == col(
        "n_needed"
    )
    return (
        item_seed_counts.fillna({"n_texts": 0})
        .withColumn("commonest", max_seed_frequency)
        .withColumn("cut", when(is_cutoff_row, col("commonest")))
        .withColumn("cut", F.max("cut").over(item_window))
        .filter("n_texts BETWEEN 1 AND cut")
        .select("item", "seed")
        .distinct()
    )


def _extract_excerpts(
    texts: pa.Array, bitmap: np.ndarray, min_match: int, min_covered_words: int
) -> pa.Array:
    data, text_bounds = concat_utf8(normalize_unicode(texts))
    words = split_words(data, text_bounds, PUNCTUATION_SPLIT_TABLE)
    seeds = RollingHash(words.hashes).windows(min_match)
    hits = np.flatnonzero(bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1)
    hit_starts = hits.searchsorted(words.bounds[:-1])
    hit_ends = hits.searchsorted(words.bounds[1:] - min_match + 1)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

    columns = {
        name: [np.empty(0, np.int64)] * len(texts)
        for name in ("seeds", "words", "starts", "ends")
    }
    for i in np.flatnonzero(
        (hit_ends - hit_starts) * min_match >= max(min_covered_words, 1)
    ):
        text_hits = hits[hit_starts[i] : hit_ends[i]]
        positions, covered_words = _get_seed_covered_words(
            words.hashes, text_hits, min_match
        )
        columns["seeds"][i], columns["words"][i] = seeds[text_hits].view(
            np.int64
        ), covered_words.view(np.int64)
        columns["starts"][i] = to_char_offsets(
            words.starts[positions]
        ) - to_char_offsets(text_bounds[i])
        columns["ends"][i] = to_char_offsets(words.ends[positions]) - to_char_offsets(
            text_bounds[i]
        )
    return to_struct_array(
        **{name: pa.array(rows, pa.list_(pa.int64())) for name, rows in columns.items()}
    )


def _get_seed_covered_words(
    words: np.ndarray, starts: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of words covered by the seeds, with ``_GAP`` between separate runs."""
    positions = np.unique(starts[:, None] + np.arange(min_match))
    gap_indices = np.flatnonzero(np.diff(positions) > 1) + 1
    return np.insert(positions, gap_indices, positions[gap_indices]), np.insert(
        words[positions], gap_indices, _GAP
    )


def _tile_batches(
    batches: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_type = batch["items"].type.value_type.field("item_id").type
        fields = {
            "key": batch["key"].type,
            "item_id": id_type,
            "coverage": pa.float64(),
            "spans": _SPANS_TYPE,
        }
        leaks = [
            (key.as_py(), *leak)
            for key, *excerpt, items in zip(*batch.columns)
            for leak in _tile_excerpt(
                *(column.values.to_numpy() for column in excerpt), items.values, rule
            )
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(leaks, pa.struct(fields)))


def _tile_excerpt(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    items: pa.StructArray,
    rule: ContaminationRule,
) -> Iterator[tuple]:
    """Tile each item against the excerpt words covered by that item's seeds, and yield any leaks."""
    words = words.view(np.uint64)
    seeds = RollingHash(words).windows(rule.min_match)
    order = np.argsort(seeds)
    seeds = seeds[order]
    for item in items:
        item_words = item["words"].values.to_numpy().view(np.uint64)
        item_seeds = np.unique(RollingHash(item_words).windows(rule.min_match))
        lo = seeds.searchsorted(item_seeds)
        hi = seeds.searchsorted(item_seeds, side="right")
        positions, text_words = _get_seed_covered_words(
            words, order[concat_ranges(lo, hi - lo)], rule.min_match
        )
        tiles = find_greedy_tiles(item_words, text_words, rule.min_match)
        coverage = sum(tile.length for tile in tiles) / len(item_words)
        if coverage >= rule.min_coverage:
            spans = [
                (starts[positions[start]], ends[positions[start + length - 1]])
                for _, start, length in tiles
            ]
            yield item["item_id"].as_py(), coverage, sorted(spans)
