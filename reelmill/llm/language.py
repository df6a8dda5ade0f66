"""Language identification by compression: a text compresses best with a dictionary of its own language."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.llm.corpus import (
    ASCII_WHITESPACE,
    held_out,
    read_documents,
    sample_texts_by_stratum,
    select_texts,
)
from reelmill.llm.tasks import Columns, as_bytes, map_texts, make_text_udf

UNDETERMINED = "und"
# Use the shortest matches zstandard can find, since the signal comes from single words and syllables.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 16,
    "chain_log": 15,
    "window_log": 20,
}
# Compress segments independently; otherwise a long text matches itself and the dictionary only affects its start.
SEGMENT_BYTES = 2_048
WHITESPACE_TO_SPACES = bytes.maketrans(
    ASCII_WHITESPACE.encode(), b" " * len(ASCII_WHITESPACE)
)
IGNORED_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content compression dictionary for each language, most frequent language first."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, convert whitespace to spaces, remove ASCII digits and punctuation, and pad with spaces."""
    return [
        b" %b " % text.translate(WHITESPACE_TO_SPACES, IGNORED_BYTES)
        for text in as_bytes(pc.utf8_lower(texts))
    ]


def _distinct_words(chunk: pa.RecordBatch) -> Columns:
    return chunk["stratum"], [
        list(set(text.split())) for text in _normalize_texts(chunk["text"])
    ]


def fit_language_model(
    labelled: DataFrame, sample_size: int = 1_000, dictionary_bytes: int = 128 << 10
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of up to `sample_size` documents per language.

    Each dictionary holds the words with the highest document frequency, up to `dictionary_bytes`. The most frequent
    come last, where matches are cheapest to encode. Rows with a null id or language are ignored.
    """
    sample, counts = sample_texts_by_stratum(
        labelled, labelled.selectExpr("doc_id", "lang AS stratum"), sample_size
    )
    word_counts = (
        map_texts(sample, _distinct_words, "lang string, words array<string>")
        .select("lang", F.explode("words").alias("word"))
        .where(F.octet_length("word") < dictionary_bytes // 16)
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    cumulative_sizes = word_counts.withColumn(
        "used", F.sum(F.octet_length("word") + 1).over(frequency_window)
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("used", "word")), asc=False)["word"], " "
    )
    contents = dict(
        cumulative_sizes.where(F.col("used") < dictionary_bytes)
        .groupBy("lang")
        .agg(content)
        .collect()
    )
    languages = sorted(counts, key=lambda language: (-counts[language], language))
    return LanguageModel(
        tuple(languages),
        tuple(f" {contents.get(name, '')} ".encode() for name in languages),
    )


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    zstd_dicts = [
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        for content in dictionaries
    ]
    for dictionary in zstd_dicts:
        dictionary.precompute_compress(compression_params=parameters)
    return [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
        for dictionary in zstd_dicts
    ]


def _size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(text[start : start + SEGMENT_BYTES]))
        for start in range(0, len(text), SEGMENT_BYTES)
    )


def _score_languages(texts: pa.Array, dictionaries: tuple[bytes, ...]) -> Columns:
    """Return each text's best dictionary index, its softmax score over negated compressed sizes, and its margin."""
    normalized = _normalize_texts(texts)
    sizes = np.array(
        [
            [_size(text, compressor) for text in normalized]
            for compressor in _build_compressors(dictionaries)
        ]
    )
    sorted_sizes = np.sort(sizes, axis=0)
    margins = (
        1 - sorted_sizes[0] / sorted_sizes[1]
        if len(sorted_sizes) > 1
        else np.ones(len(normalized))
    )
    return (
        sizes.argmin(axis=0),
        1 / np.exp(sorted_sizes[0] - sorted_sizes).sum(axis=0),
        margins,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Classify each full text by compressing it with every dictionary, without a shuffle. Returns, per input row:

    - `nearest`: the language with the smallest compressed size; ties go to the most frequent in training.
    - `score`: confidence in `nearest`, from 0 to 1; each extra compressed byte divides a language's weight by e.
    - `margin`: the fraction of bytes saved relative to the second-best language; 1 if there is only one language.
    - `rejected`: whether the margin is below `min_margin`, as for very short, mixed or unknown-language texts.
    - `lang`: `nearest`, or "und" if rejected.

    Null texts, texts with no letters, and all texts if the model has no languages are rejected, with "und" as
    `nearest` and 0 as score and margin. Duplicate rows and rows with a null id are classified like any other.
    """
    dictionaries = docs.sparkSession.sparkContext.broadcast(
        model.dictionaries or (b" ",)
    )
    score_udf = make_text_udf(
        lambda chunk: _score_languages(chunk, dictionaries.value),
        "best int, score double, margin double",
    )
    scored = select_texts(docs).select(
        "doc_id",
        (F.col("text").rlike(r"\p{L}") & F.lit(bool(model.languages))).alias(
            "readable"
        ),
        score_udf(F.col("text")).alias("found"),
    )

    def when_readable(value: Column, default: str | float) -> Column:
        return F.when(F.col("readable"), value).otherwise(default)

    nearest = when_readable(
        F.get(F.lit([*model.languages, UNDETERMINED]), "found.best"), UNDETERMINED
    )
    is_rejected = ~F.col("readable") | (F.col("found.margin") < min_margin)
    return scored.select(
        "doc_id",
        F.when(is_rejected, UNDETERMINED).otherwise(nearest).alias("lang"),
        nearest.alias("nearest"),
        when_readable(F.col("found.score"), 0.0).alias("score"),
        when_readable(F.col("found.margin"), 0.0).alias("margin"),
        is_rejected.alias("rejected"),
    )


def run_compression_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, predict every document's language, and flag low-margin predictions."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )
