"""Secret scanning with a trigram inverted index.

The index is partitioned by document: each row is a shard containing a batch of texts and the posting lists
for all their trigrams. This keeps posting lists short even for very common trigrams, avoids a shuffle, and
lets candidates be verified locally. The index is independent of the rules, so it can be written to Parquet
and reused when they change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varve.llm.rows import sanitize_text
from varve.llm.tasks import iter_chunks, to_list_array
from varve.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from varve.llm.words import concat_utf8

# Each posting is a text's index within its shard and must fit in one byte.
_TEXTS_PER_SHARD = 256
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` of each leftmost, non-overlapping match as a secret.

    That group, or ``length_group`` if set, must have at least ``min_length`` characters. Shorter matches are
    skipped, and the search resumes after them.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each secret. Character classes and case folding are ASCII-only."""
        length_group = self.group if self.length_group is None else self.length_group
        return [
            match.span(self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(length_group) - match.start(length_group) >= self.min_length
        ]


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        length_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bauthorization: *(?:bearer|basic) +([\w.~+/-]{12,}=*)", group=1
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]{3,}+)@", group=1),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (kind, start, end), sorted by start and then by rule.

    Spans from different rules may overlap. Null or empty texts have no spans, and long texts are scanned in
    full. Duplicate rows are preserved, ids may be null, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    return search_index(build_index(docs), rules)


def build_index(docs: DataFrame) -> DataFrame:
    """Build a trigram index over all texts. Each shard holds about 1 MB of text, or a single longer text."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], max_rows=_TEXTS_PER_SHARD):
                columns = [
                    batch["doc_id"][chunk],
                    batch["text"][chunk],
                    *_build_inverted_index(batch["text"][chunk]),
                ]
                shard = [to_list_array(column, [0, len(column)]) for column in columns]
                yield pa.record_batch(
                    shard, ["doc_ids", "texts", "trigrams", "postings"]
                )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        index_batches,
        f"doc_ids array<{id_type}>, texts array<string>, trigrams array<int>, postings array<binary>",
    )


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Run each rule on the texts that match its trigram query, or on all texts if it requires no trigrams."""
    queries = [(rule, build_trigram_query(rule.pattern)) for rule in rules]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in zip(*batch.columns):
                doc_ids, texts, trigrams, postings = (column.values for column in shard)
                spans = _search_shard(
                    texts.to_pylist(), trigrams.to_numpy(), postings, queries
                )
                yield pa.record_batch(
                    [doc_ids, pa.array(spans, _SPANS_TYPE)], ["doc_id", "spans"]
                )

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.select("doc_ids", "texts", "trigrams", "postings").mapInArrow(
        search_batches,
        f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int>>",
    )


def _build_inverted_index(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return a shard's trigrams in ascending order and a posting list of text indices for each."""
    data, offsets = concat_utf8(texts)
    # Read a four-byte window at each offset, then replace its last byte with the text's index.
    windows = np.ndarray(len(data), ">u4", data.lower() + bytes(3), strides=1)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
    entries = windows & np.uint32(0xFFFFFF00) | text_indices
    entries.sort()
    entries = entries[np.append(True, entries[1:] != entries[:-1])]
    trigrams = (entries >> 8).astype(np.int32)
    starts = np.flatnonzero(np.diff(trigrams, prepend=-1, append=-1)).astype(np.int32)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(entries.astype(np.uint8))]
    return pa.array(trigrams[starts[:-1]]), pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, buffers
    )


def _search_shard(
    texts: list[str],
    trigrams: np.ndarray,
    postings: pa.Array,
    queries: Sequence[tuple[SecretRule, bytes | Query]],
) -> list[list[tuple[str, int, int]]]:
    def find_candidates(query: bytes | Query) -> set[int]:
        if query == MATCH_ALL:
            return set(range(len(texts)))
        if isinstance(query, bytes):
            trigram = np.int32(int.from_bytes(query))
            pos = trigrams.searchsorted(trigram)
            return (
                set(postings[pos].as_py())
                if pos < len(trigrams) and trigrams[pos] == trigram
                else set()
            )
        combine = set.intersection if query.needs_all else set.union
        return combine(*map(find_candidates, query.terms))

    spans_by_text = [[] for _ in texts]
    for rule, query in queries:
        for text_index in find_candidates(query):
            spans_by_text[text_index] += [
                (rule.kind, *span) for span in rule.spans(texts[text_index])
            ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]
