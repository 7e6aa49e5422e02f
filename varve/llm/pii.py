"""PII detection using weak supervision.

Broad regexes generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
A label model estimates each function's accuracy from corpus-wide votes using expectation-maximisation. Its
probabilistic labels train a classifier that also uses the span's shape and surrounding words as features.

Spans are extracted, labelled and classified by row-level SQL expressions, so no Python runs on the
executors and no text is shuffled. Training needs only counts per vote pattern and a bounded sample.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    concat,
    count,
    exp,
    inline,
    left,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from varve.llm.pii_kinds import IMPERSONAL_CUES, PII_KINDS, PiiKind
from varve.llm.rows import let, prefix_sums, sanitize_text
from varve.llm.weak_labels import ABSTAIN, AGAINST, FOR, fit_classifier, fit_label_model
from varve.sources.scratch import materialize, written_out

N_WEIGHTS = 1 << 16

_CONTEXT_CHARS = 40
# Candidates are truncated to this length for labeling functions and features. Validation uses the full value.
_VALUE_CHARS = 256


class LabelingFunction(NamedTuple):
    """A rule that votes when its pattern for a PII kind matches the ``value``, ``before`` or ``after`` field."""

    name: str
    vote: int
    looks_at: str
    pattern: Callable[[PiiKind], str | None]


def _preceding_cue_pattern(cues: str, max_words_between: int) -> str:
    return rf"(?<!\p{{L}}){cues}(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}[^\p{{L}}0-9]*$"


LABELING_FUNCTIONS = (
    LabelingFunction("regex_layout", FOR, "value", lambda kind: kind.layout),
    LabelingFunction(
        "regex_repetition",
        AGAINST,
        "value",
        lambda _: r"^(\w++)(?:\W++\1)++$|^(.)\2++$",
    ),
    LabelingFunction(
        "gazetteer_start",
        FOR,
        "value",
        lambda kind: kind.known_start and f"^{kind.known_start}",
    ),
    LabelingFunction(
        "gazetteer_end",
        FOR,
        "value",
        lambda kind: kind.known_end and rf"\P{{L}}{kind.known_end}$",
    ),
    LabelingFunction(
        "gazetteer_impersonal", AGAINST, "value", lambda kind: kind.impersonal
    ),
    LabelingFunction(
        "context_personal",
        FOR,
        "before",
        lambda kind: _preceding_cue_pattern(kind.cues, 3),
    ),
    LabelingFunction(
        "context_impersonal",
        AGAINST,
        "before",
        lambda _: _preceding_cue_pattern(IMPERSONAL_CUES, 1),
    ),
    LabelingFunction("context_embedded", AGAINST, "after", lambda _: r"^[.-]?\w"),
)
# Each candidate's first vote, for or against, comes from its kind's strict validator.
LABELER_NAMES = ("regex_strict", *(labeler.name for labeler in LABELING_FUNCTIONS))


class SpanModel(NamedTuple):
    """Classifier weights and the estimated accuracy of each labeling function per PII kind."""

    weights: np.ndarray
    reliabilities: dict[str, dict[str, float]]


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, training on ``docs`` if no model is given.

    A span has ``kind``, ``start``, ``end``, the classifier's ``probability``, and ``base``. Base spans are
    valid emails, IP addresses, card numbers and international phone numbers, and are always reported;
    other spans need a probability above 0.5. Spans are sorted by kind, in ``PII_KINDS`` order, then by
    start offset. Spans of different kinds may overlap. Null or empty texts have no spans, and long texts
    are scanned in full. Duplicate rows are preserved, ids may be null, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    candidates = extract_candidate_spans(docs)
    if model is None:
        candidates = materialize(candidates)
        model = train_span_model(candidates)
    return classify_spans(candidates, model)


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, with labeling function ``votes`` and hashed ``features``."""
    candidates = let(
        sanitize_text(),
        lambda text: concat(*[_extract_candidates(text, kind) for kind in PII_KINDS]),
    )
    return docs.select("doc_id", candidates.alias("candidates"))


def train_span_model(
    candidates: DataFrame, max_per_pattern: int = 512, max_examples: int = 50_000
) -> SpanModel:
    """Fit the label model on the votes for all candidates, then train the classifier.

    The label model only collects counts by kind and vote pattern, at most 768 rows per kind. The
    classifier is trained on a hash-based sample: up to ``max_per_pattern`` distinct candidates per vote
    pattern, and ``max_examples`` in total.
    """
    sample_hash = xxhash64("features")
    buckets = (
        candidates.select(inline("candidates"))
        .groupBy("kind", "votes", pmod(sample_hash, max_per_pattern).alias("slot"))
        .agg(count("*").alias("n"), min_by("features", sample_hash).alias("features"))
    )
    with written_out(buckets) as buckets:
        pattern_counts = sorted(
            buckets.groupBy("kind", "votes").agg(F.sum("n")).collect()
        )
        sample = buckets.orderBy("slot", "kind", "votes").limit(max_examples).collect()

    positive_probs, reliabilities = {}, {}
    for kind, rows in groupby(pattern_counts, lambda row: row.kind):
        _, votes, counts = zip(*rows)
        label_model = fit_label_model(np.array(votes), np.array(counts, float))
        positive_probs |= {
            (kind, *pattern): prob for pattern, prob in zip(votes, label_model.positive)
        }
        reliabilities[kind] = dict(zip(LABELER_NAMES, label_model.reliability.tolist()))
    targets = np.array([positive_probs[row.kind, *row.votes] for row in sample])
    return SpanModel(
        fit_classifier([row.features for row in sample], targets, N_WEIGHTS),
        reliabilities,
    )


def classify_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Score the candidates, keeping base spans and any others with a probability above 0.5."""
    # One string is much faster to pass to the JVM than many numbers, and Spark constant-folds it into an array.
    weights = split(
        lit(",".join(f"{weight:.6g}" for weight in model.weights)), ","
    ).cast("array<double>")

    def score_span(span: Column) -> Column:
        logit = aggregate(
            span["features"], lit(0.0), lambda acc, feature: acc + weights[feature]
        )
        fields = [span[name].alias(name) for name in ("kind", "start", "end", "base")]
        return struct(*fields, (1 / (1 + exp(-logit))).alias("probability"))

    spans = transform("candidates", score_span)
    accepted = F.filter(spans, lambda span: span["base"] | (span["probability"] > 0.5))
    return candidates.select("doc_id", accepted.alias("spans"))


def _extract_candidates(text: Column, kind: PiiKind) -> Column:
    def label_match(match: Column) -> Column:
        normalized = struct(
            lower(left(match["value"], lit(_VALUE_CHARS))).alias("value"),
            lower(right(match["before"], lit(_CONTEXT_CHARS))).alias("before"),
            lower(left(match["after"], lit(_CONTEXT_CHARS))).alias("after"),
            (
                kind.is_valid(match["value"])
                if kind.is_valid
                else lit(None).cast("boolean")
            ).alias("valid"),
        )
        return let(
            normalized,
            lambda span: let(
                _apply_labeling_functions(span, kind),
                lambda votes: build_candidate(match, span, votes),
            ),
        )

    def build_candidate(match: Column, span: Column, votes: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            (match["end"] - length(match["value"])).alias("start"),
            match["end"].alias("end"),
            (span["valid"] & kind.base).alias("base"),
            votes.alias("votes"),
            _extract_features(span, votes, kind).alias("features"),
        )

    def matches_to_candidates(values: Column) -> Column:
        matches = let(
            split(text, kind.pattern), lambda gaps: _add_match_context(values, gaps)
        )
        plausible = F.filter(
            matches, lambda match: match["value"].rlike(kind.plausible)
        )
        return when(size(values) > 0, transform(plausible, label_match)).otherwise(
            array()
        )

    return let(
        when(text.rlike(kind.clue), regexp_extract_all(text, lit(kind.pattern), 0)),
        matches_to_candidates,
    )


def _add_match_context(values: Column, gaps: Column) -> Column:
    """Add each match's ``end`` offset and the text ``before`` and ``after`` it, up to the adjacent matches."""
    before = F.slice(gaps, 1, size(values))
    after = F.slice(gaps, 2, size(values))
    ends = prefix_sums(
        zip_with(before, values, lambda gap, value: length(gap) + length(value))
    )
    return arrays_zip(values, before, after, ends).cast(
        "array<struct<value: string, before: string, after: string, end: int>>"
    )


def _apply_labeling_functions(span: Column, kind: PiiKind) -> Column:
    votes = [when(span["valid"], FOR).when(~span["valid"], AGAINST).otherwise(ABSTAIN)]
    for labeler in LABELING_FUNCTIONS:
        pattern = labeler.pattern(kind)
        is_match = span[labeler.looks_at].rlike(pattern) if pattern else lit(False)
        votes.append(when(is_match, labeler.vote).otherwise(ABSTAIN))
    return array(*votes)


def _extract_features(span: Column, votes: Column, kind: PiiKind) -> Column:
    """Return hashed features for the votes and the span's shape, first and last words, and adjacent words."""
    text_features = array(
        regexp_replace(regexp_replace(span["value"], r"\p{L}+", "a"), "[0-9]", "0"),
        regexp_extract(span["value"], r"\p{L}+|[0-9]{1,2}", 0),
        regexp_extract(span["value"], r"\P{L}(\p{L}++)$", 1),
        regexp_extract(span["before"], r"(\p{L}++)\P{L}*+$", 1),
        regexp_extract(span["after"], r"\p{L}+", 0),
    )
    return transform(
        concat(votes.cast("array<string>"), text_features),
        lambda value, index: pmod(F.hash(lit(kind.name), index, value), N_WEIGHTS),
    )
