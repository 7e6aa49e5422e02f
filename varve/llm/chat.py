"""Deduplicate logged conversations by prefix and render them for training.

A chat service sends the full history with each request, so its log contains many snapshots of a conversation,
each one exchange longer. A rolling hash over the turns identifies each prefix. A conversation is dropped if
its final hash matches an earlier hash of another conversation. No Python runs on the executors.

The log must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Duplicate rows count
once, and rows with a null ``conv_id`` are dropped. Null text defaults to empty and a null role to ``unknown``.
Turn numbers are only used for ordering: nulls sort last, and ties are broken by ``ROLES`` and then by hash.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    max_by,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from varve.llm.rows import prefix_sums, sanitize_text
from varve.operators.skew import lookup_join
from varve.sources.scratch import ScratchFolder, materialize

ROLES = ("system", "user", "assistant", "tool")
TURNS_PER_PART = 1024

_TURN_ORDER = ("turn", "role_rank", "digest")
_TURN_KEY = ("conv_id", *_TURN_ORDER)
_MAX_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    If a role or text contains one of the ``markers``, a space is inserted after the marker's first character
    to prevent turn injection. Training targets cover the text and closing of turns from ``trained_roles``.
    """

    opening: str
    separator: str
    closing: str
    markers: tuple[str, ...] = ()
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", markers=("<|im_start|>", "<|im_end|>")
)


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations: those that are not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest id. The result has ``conv_id``, ``part``,
    ``n_turns``, ``n_copies``, ``text`` and ``targets`` (the spans to train on). A conversation of up to
    ``turns_per_part`` turns yields one row, part 0. A longer one is split into parts of that many turns, so
    it is never collected in a single task, regardless of its turn numbering. Concatenating the parts in
    order gives the full text. An empty log returns no rows.
    """
    turns_df = _prepare_turns(log_df)
    is_long = col("length") > turns_per_part
    with ScratchFolder(log_df.sparkSession, "chats") as scratch:
        numbered_df = _assign_turn_positions(turns_df, scratch)
        maximal_df = materialize(
            _find_maximal_conversations(
                scratch.keep(_compute_prefix_hashes(numbered_df))
            )
        )
        part = F.expr(f"(position - 1) div {turns_per_part}").alias("part")
        parts_df = materialize(
            numbered_df.join(maximal_df.filter(is_long), "conv_id").select(
                *_TURN_KEY, part
            )
        )

    deduped_df = lookup_join(turns_df, maximal_df, ["conv_id"])
    short_df = deduped_df.filter(~is_long).withColumn("part", lit(0))
    return _render_parts(
        short_df.unionByName(
            deduped_df.filter(is_long).join(parts_df, list(_TURN_KEY))
        ),
        template,
    )


def _render_parts(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render one row per conversation ``part``, with its turns in order."""

    def escape_markers(value: Column) -> Column:
        for marker in template.markers:
            value = replace(value, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return value

    def build_target_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["body"])
        return when(turn["trained"], struct(start.alias("start"), end.alias("end")))

    rendered_turn = struct(
        *_TURN_ORDER,
        concat(
            lit(template.opening), escape_markers(col("role")), lit(template.separator)
        ).alias("head"),
        concat(escape_markers(col("text")), lit(template.closing)).alias("body"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    turn_texts = transform("turns", lambda turn: concat(turn["head"], turn["body"]))
    end_offsets = prefix_sums(transform(turn_texts, length))
    return (
        turns_df.groupBy("conv_id", "part", "n_copies")
        .agg(sort_array(collect_set(rendered_turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            array_join(turn_texts, "").alias("text"),
            array_compact(zip_with("turns", end_offsets, build_target_span)).alias(
                "targets"
            ),
        )
    )


def _prepare_turns(log_df: DataFrame) -> DataFrame:
    turns_df = log_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        sanitize_text().alias("text"),
    )
    return turns_df.withColumns(
        {
            "role_rank": -array_position(lit(list(reversed(ROLES))), col("role")),
            "digest": unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)),
        }
    )


def _assign_turn_positions(turns_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Assign each distinct turn a 1-based ``position`` and a ``block``.

    Blocks are balanced range partitions, so they split a huge conversation even if its turn numbers are
    missing, tied or sparse. They are materialized because Spark resamples the range boundaries for each job.
    """
    partitioned_df = (
        turns_df.select(*_TURN_KEY).distinct().repartitionByRange(*_TURN_KEY)
    )
    blocks_df = scratch.keep(partitioned_df.withColumn("block", spark_partition_id()))
    return scratch.keep(
        _cumulative_aggregate(blocks_df, {"position": lit(1)}, F.sum, operator.add)
    )


def _compute_prefix_hashes(numbered_df: DataFrame) -> DataFrame:
    """Compute ``prefix``, a 128-bit rolling hash of the conversation up to each ``position``."""
    hash_halves = {
        name: xxhash64(lit(name), "position", "digest") for name in ("high", "low")
    }
    hashed_df = _cumulative_aggregate(
        numbered_df, hash_halves, bit_xor, lambda x, acc: x.bitwiseXOR(acc)
    )
    return hashed_df.select("conv_id", "position", struct(*hash_halves).alias("prefix"))


def _cumulative_aggregate(
    turns_df: DataFrame,
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per conversation by combining in-block results with earlier block totals."""
    prior_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(*_TURN_ORDER)
    totals_df = turns_df.groupBy("conv_id", "block").agg(
        *[agg_fn(expr).alias(name) for name, expr in exprs.items()]
    )
    prior_totals_df = totals_df.select(
        "conv_id",
        "block",
        *[
            coalesce(agg_fn(name).over(prior_window), lit(0)).alias(name)
            for name in exprs
        ],
    )
    return turns_df.join(prior_totals_df, ["conv_id", "block"]).withColumns(
        {
            name: combine_fn(agg_fn(expr).over(block_window), col(name))
            for name, expr in exprs.items()
        }
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id``, ``length`` and ``n_copies`` of each distinct maximal conversation."""
    final_hashes_df = prefixes_df.groupBy("conv_id").agg(
        F.max("position").alias("position"),
        max_by("prefix", "position").alias("prefix"),
    )
    proper_prefixes_df = prefixes_df.join(
        final_hashes_df.drop("prefix"), ["conv_id", "position"], "left_anti"
    )
    distinct_df = final_hashes_df.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("position").alias("length"),
        count("*").alias("n_copies"),
    )
    return distinct_df.join(
        proper_prefixes_df.select("prefix").distinct(), "prefix", "left_anti"
    ).drop("prefix")
