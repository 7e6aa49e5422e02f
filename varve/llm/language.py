"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's training text. A closer language
yields fewer, longer phrases. The normalised phrase count estimates the cross-entropy.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    shiftright,
    sort_array,
    substring,
    xxhash64,
)

from varve.llm.rows import sanitize_text
from varve.llm.suffix_automaton import EDGE_DTYPE, CrossParser, build_automaton
from varve.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    broadcast_model,
    to_struct_array,
)
from varve.llm.words import normalize_unicode, concat_utf8

UNDETERMINED = "und"

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# A parsing table is built for each chunk and language, one at a time. Large chunks amortise that cost.
_CHUNK_BYTES = 8 << 20


class LanguageProfile(NamedTuple):
    """Suffix automaton built from ``n_bytes`` of a language's training text."""

    name: str
    n_bytes: int
    edges: np.ndarray


def fit_language_profiles(
    labelled: DataFrame,
    passages_per_language: int = 512,
    passage_chars: int = 256,
    max_passages: int = 8192,
) -> list[LanguageProfile]:
    """Build a suffix automaton for each ``lang`` from a bounded sample of the ``text`` column.

    Samples one passage from each of up to ``passages_per_language`` distinct texts, or fewer if the total
    across languages would exceed ``max_passages``. This bounds the model size, at 27 bytes per sampled
    byte. Sampling is by text hash, so ids, row order and duplicate rows have no effect. Rows with a null
    ``lang`` or no letters are not sampled.
    """
    examples = labelled.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    n_languages = examples.select("lang").distinct().count()
    if n_languages > max_passages:
        raise ValueError(
            f"{n_languages} languages do not fit into {max_passages} passages"
        )
    n_buckets = min(passages_per_language, max_passages // max(n_languages, 1))

    text_hash = xxhash64("text")
    start = (
        pmod(
            shiftright(text_hash, 20),
            greatest(length("text") - passage_chars + 1, lit(1)),
        )
        + 1
    )
    passage = substring("text", start.cast("int"), passage_chars)
    automata = (
        examples.filter(col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            pmod(text_hash, n_buckets).alias("slot"),
            text_hash.alias("draw"),
            passage.alias("text"),
        )
        .groupBy("lang", "slot")
        .agg(min_by("text", "draw").alias("text"))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("text")), " ").alias("text"))
        .select(
            "lang",
            apply_text_udf(_build_automata, "n_bytes long, edges binary").alias(
                "automaton"
            ),
        )
    )
    return [
        LanguageProfile(
            name, automaton.n_bytes, np.frombuffer(automaton.edges, EDGE_DTYPE)
        )
        for name, automaton in sorted(automata.collect())
    ]


def identify_languages(
    docs: DataFrame, profiles: Sequence[LanguageProfile]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1, and the prediction's ``bits_per_byte``.

    Predictions use only the text, untruncated, ignoring case, digits and punctuation. No shuffle is needed.
    A language's weight halves for each extra phrase it needs compared with the predicted language, and the
    score is the predicted language's normalised weight. Ties go to the language listed first. The result
    is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` is empty. Duplicate
    rows are classified individually, ids may be null, other columns are ignored, and empty input produces
    empty output.
    """
    broadcast_profiles = broadcast_model(docs.sparkSession, profiles)
    prediction = apply_text_udf(
        lambda texts: _predict_languages(texts, broadcast_profiles.value),
        "lang_pred string, score double, bits_per_byte double",
        _CHUNK_BYTES,
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of lowercased words, each followed by one space, and the offsets of each text."""
    data, bounds = concat_utf8(normalize_unicode(texts))
    data = np.frombuffer(data.translate(_LETTER_TRANSLATION_TABLE), np.uint8)
    in_word = data != ord(" ")
    keep_mask = in_word | np.roll(in_word, 1)
    return data[keep_mask], lengths_to_offsets(
        [np.count_nonzero(mask) for mask in np.split(keep_mask, bounds[1:-1])]
    )


def _build_automata(texts: pa.Array) -> pa.Array:
    data, bounds = _normalize_texts(texts)
    edges = [
        build_automaton(text.tobytes()).tobytes()
        for text in np.split(data, bounds[1:-1])
    ]
    return to_struct_array(n_bytes=np.diff(bounds), edges=pa.array(edges, pa.binary()))


def _predict_languages(
    texts: pa.Array, profiles: Sequence[LanguageProfile]
) -> pa.Array:
    is_classifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) & bool(profiles)
    profiles = profiles or [LanguageProfile(UNDETERMINED, 0, np.empty(0, EDGE_DTYPE))]
    data, bounds = _normalize_texts(texts)
    parser = CrossParser(data, bounds)

    # Encoding a phrase takes its offset in the training text, plus a byte for its length or an unseen letter.
    # A larger sample yields longer phrases but more bits per phrase, which keeps languages comparable.
    phrase_bits = np.log2([profile.n_bytes + 1 for profile in profiles]) + 8
    bits = (
        np.column_stack([parser.count_phrases(profile.edges) for profile in profiles])
        * phrase_bits
    )
    best_indices = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    weights = np.exp2((min_bits[:, None] - bits) / phrase_bits[best_indices, None])
    names = np.array([profile.name for profile in profiles], object)
    return to_struct_array(
        lang_pred=pa.array(
            np.where(is_classifiable, names[best_indices], UNDETERMINED), pa.string()
        ),
        score=is_classifiable / weights.sum(axis=1),
        bits_per_byte=pa.array(
            min_bits / np.maximum(np.diff(bounds), 1), mask=~is_classifiable
        ),
    )
