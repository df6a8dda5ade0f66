"""A quality classifier that labels every line good or bad and scores a document by its fraction of good text.

Line labels are modelled with a linear-chain conditional random field (CRF). It uses structural features of each line
and its two neighbours rather than vocabulary, so it is not biased towards any topic or training language.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.chain_field import LinearChainCRF, fit_crf
from reelmill.llm.corpus import (
    held_out,
    read_documents,
    read_labels,
    sample_texts_by_stratum,
    sanitize_text,
)
from reelmill.llm.hashing import WordSpans, ngram_hashes, mix_hash
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import Columns, map_texts, make_text_udf

QUALITY_THRESHOLD = 0.7
# Byte classes whose relative frequencies are used as line features.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    b"!?",
    b"\"'()-:;",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
NUM_FEATURES = len(BYTE_CLASSES) + 9
# Clip z-scores to this magnitude; more extreme values add no information.
MAX_Z_SCORE = 6.0
MIN_STDDEV = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A CRF over standardized line features."""

    means: np.ndarray
    deviations: np.ndarray
    field: LinearChainCRF

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's quality score and the probability that each of its lines is good."""
        features, lengths = extract_line_features(texts)
        line_scores = features.holding(
            self.field.marginals(
                _build_context_features(features, self.means, self.deviations)
            )
        )
        weights = line_scores.holding(lengths + 1.0)
        return (
            np.clip(
                line_scores.holding(line_scores.values * weights.values).sums()
                / weights.sums(),
                0,
                1,
            ),
            line_scores.to_arrow(),
        )


def extract_line_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return `NUM_FEATURES` features per line, grouped by text, and the length of every line in code points."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = RaggedArray.utf8(split_texts.values)
    line_sizes = np.maximum(lines.lengths, 1)
    sizes_by_text = RaggedArray(line_sizes, split_texts.offsets.to_numpy())
    class_ids = BYTE_CLASS_LOOKUP.take(lines.values)
    classified = lines.holding(class_ids).where(class_ids > 0)
    class_ratios = [
        classified.holding(classified.values == class_id).sums() / line_sizes
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]

    words = WordSpans.of(lines)
    hashes = words.hashes()
    trigrams = ngram_hashes(hashes, 3)
    word_counts = np.maximum(hashes.lengths, 1)
    word_sizes = words.ends - words.starts.values
    is_sentence_end = np.isin(lines.values[words.ends - 1], list(b'.!?"'))
    features = [
        *np.sqrt(class_ratios),
        np.log(line_sizes),
        line_sizes / sizes_by_text.spread(sizes_by_text.sums()),
        np.log1p(hashes.holding(word_sizes).sums() / word_counts),
        hashes.holding(word_sizes <= 3).sums() / word_counts,
        hashes.holding(is_sentence_end).sums() / word_counts,
        hashes.holding(is_sentence_end & np.roll(hashes.opens_row(), -1)).sums(),
        (hashes.lengths - hashes.without_runs().lengths) / word_counts,
        (hashes.lengths - hashes.distinct().lengths) / word_counts,
        (trigrams.lengths - trigrams.distinct().lengths) / word_counts,
    ]
    return (
        sizes_by_text.holding(np.stack(features, axis=1)),
        pc.utf8_length(split_texts.values).to_numpy(),
    )


def _build_context_features(
    features: RaggedArray, means: np.ndarray, stddevs: np.ndarray
) -> RaggedArray:
    """Concatenate the standardized features of each line and its neighbours, first/last flags and a bias term."""
    z_scores = np.clip((features.values - means) / stddevs, -MAX_Z_SCORE, MAX_Z_SCORE)
    is_first = features.opens_row()[:, None]
    is_last = np.roll(is_first, -1)
    prev_z_scores = np.roll(z_scores, 1, axis=0) * ~is_first
    next_z_scores = np.roll(z_scores, -1, axis=0) * ~is_last
    return features.holding(
        np.hstack(
            [
                z_scores,
                prev_z_scores,
                next_z_scores,
                is_first,
                is_last,
                np.ones_like(is_first),
            ]
        )
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4_000, sample_lines: int = 32
) -> QualityModel:
    """Train a model on the documents that have a `quality` label (1 good, 0 bad) in `labels`.

    The sample is limited to `sample_size` documents and `sample_lines` consecutive lines per document. Features are
    computed on the executors, and lines inherit their document's label. Sampled documents are concatenated in pairs
    so that the CRF also sees label transitions within a sequence.

    Null labels and labels with no matching document are ignored. With no labels, every score is 0.5.
    """
    labelled_df = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality", "'all' AS stratum"
    )
    sample_df, _ = sample_texts_by_stratum(
        docs, labelled_df.join(docs.select("doc_id"), "doc_id", "semi"), sample_size
    )

    def sample_line_features(chunk: pa.RecordBatch) -> Columns:
        features, _ = extract_line_features(chunk["text"])
        sample_ranks = chunk["turn"].to_numpy().astype(np.int64)
        offsets = RaggedArray.counting(np.minimum(features.lengths, sample_lines))
        indices = (
            offsets.spread(
                features.starts
                + mix_hash(sample_ranks) % (features.lengths - offsets.lengths + 1)
            )
            + offsets.values
        )
        return (
            sample_ranks,
            chunk["quality"],
            RaggedArray(
                features.values[indices].ravel(), offsets.bounds * NUM_FEATURES
            ).to_arrow(),
        )

    examples = map_texts(
        sample_df,
        sample_line_features,
        "turn bigint, quality int, features array<double>",
    )
    examples = examples.toArrow().sort_by("turn")
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    )
    lines = RaggedArray.of(
        feature_matrix,
        pc.list_value_length(examples["features"]).to_numpy() // NUM_FEATURES,
    )
    doc_pairs = RaggedArray(
        feature_matrix, np.union1d(lines.bounds[::2], lines.bounds[-1:])
    )
    stats_input = feature_matrix if len(feature_matrix) else np.zeros((1, NUM_FEATURES))
    means = stats_input.mean(axis=0)
    stddevs = np.maximum(stats_input.std(axis=0), MIN_STDDEV)
    crf = fit_crf(
        _build_context_features(doc_pairs, means, stddevs),
        lines.spread(examples["quality"].to_numpy()),
    )
    return QualityModel(means, stddevs, crf)


def score_text(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a struct column with the text's `score` and its `line_scores`, one per newline-delimited line.

    A line's score is its forward-backward probability of being good. The text's score is their mean, weighted by
    line length in code points, including the newline. Null or empty text is treated as a single empty line.
    """
    return make_text_udf(model.judge, "score double, line_scores array<double>")(
        sanitize_text(text)
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and the `score_text` fields for every row, including duplicates and rows with a null id."""
    return docs.select("doc_id", score_text(model).alias("judged")).select(
        "doc_id", "judged.*"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. No shuffle is required."""
    return docs.where(score_text(model)["score"] >= threshold)


def fit_on_training_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on the labels in `data_dir`, excluding the held-out set."""
    return fit_quality_model(
        read_documents(spark, data_dir), read_labels(spark, data_dir).where(~held_out())
    )


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, line count and number of lines labelled bad."""
    scored_df = score_documents(
        read_documents(spark, data_dir), fit_on_training_labels(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("line_scores").cast("bigint").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5))
        .cast("bigint")
        .alias("n_bad_lines"),
    )
