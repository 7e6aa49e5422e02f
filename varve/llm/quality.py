"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from varve.llm.crf import LineCrf, fit_crf
from varve.llm.line_features import N_FEATURES, extract_line_features
from varve.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    to_list_array,
    to_struct_array,
)

MIN_SCORE = 0.3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 32
) -> LineCrf:
    """Train the CRF on ``labels`` (``doc_id``, and ``quality`` 1 for good or 0 for bad).

    Training uses a hash-based sample of up to ``max_documents`` labelled documents, taking up to
    ``max_lines`` consecutive lines from the middle of each. Lines inherit their document's label. Documents
    are concatenated in pairs, since the CRF would otherwise never see transitions between good and bad lines.

    Null ids and null labels are ignored. An id with multiple labels uses the lowest, and an id with multiple
    texts contributes one example. With no training examples, the model scores every line 0.5.
    """
    sample = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )

    def featurize_middle_lines(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        doc_features = np.split(lines.features, lines.bounds[1:-1])
        return pa.array(
            [
                doc[max(0, len(doc) - max_lines) // 2 :][:max_lines].tobytes()
                for doc in doc_features
            ]
        )

    examples = sorted(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            "draw",
            "quality",
            apply_text_udf(featurize_middle_lines, "binary").alias("features"),
        )
        .groupBy("draw", "quality")
        .agg(F.max("features").alias("features"))
        .collect()
    )
    features = np.frombuffer(
        b"".join(row.features for row in examples), np.uint8
    ).reshape(-1, N_FEATURES)
    n_lines = np.array([len(row.features) // N_FEATURES for row in examples], int)
    line_labels = np.repeat(np.array([row.quality for row in examples], int), n_lines)
    return fit_crf(
        features,
        line_labels,
        np.append(lengths_to_offsets(n_lines)[:-1:2], len(features)),
    )


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``line_scores``, using only each row's full text. Requires no shuffle.

    A line's score is its probability of being good; the document score is the length-weighted mean.
    Null, empty and whitespace-only texts score 0. Duplicate rows are preserved, ids may be null,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", _quality_score_column(model).alias("quality")).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    docs: DataFrame, model: LineCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, without deduplicating. Null and empty texts score 0."""
    return docs.filter(_quality_score_column(model)["score"] >= min_score)


def _quality_score_column(model: LineCrf) -> Column:
    def score_chunk(texts: pa.Array) -> pa.Array:
        features, lengths, offsets = extract_line_features(texts)
        line_scores = np.minimum(model.marginals(features, offsets), 1)
        doc_lengths = np.maximum(np.add.reduceat(lengths, offsets[:-1]), 1)
        # Round because the last digits depend on the other texts in the chunk, and therefore on partitioning.
        score = np.round(
            np.add.reduceat(line_scores * lengths, offsets[:-1]) / doc_lengths, 9
        )
        return to_struct_array(
            score=score,
            line_scores=to_list_array(line_scores.astype(np.float32), offsets),
        )

    return apply_text_udf(score_chunk, "score double, line_scores array<float>")
