"""Remove passages that also appear in an earlier document from otherwise unique documents.

Paragraphs are matched with MinHash LSH banding, which also finds edited copies. That misses passages pasted into the
middle of a paragraph or spanning several short ones, so word sequences that appear verbatim in an earlier document
are removed too.

Both methods produce *spans*: a `doc_id` and a half-open range [`first`, `after`) of zero-based word indices.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import (
    join_to_documents,
    select_texts_with_id,
    read_documents,
    sanitize_text,
)
from reelmill.llm.hashing import (
    WordSpans,
    ngram_hashes,
    minhash_band_keys,
    window_argmin,
)
from reelmill.llm.linking import (
    SimilarityConfig,
    colliding,
    compute_digests,
    cluster_similar_items,
    representatives,
)
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import (
    Columns,
    as_bytes,
    map_texts,
    checkpoint_rows,
    checkpoint_stage,
)
from reelmill.operators.joins import lookup_join

MIN_WORDS = 50
HASHES_PER_BAND = 4
MISS_RATE = 1e-4
SPAN_SCHEMA = "doc_id bigint, first int, after int"
CLEANED_TEXT_SCHEMA = "text string, cuts array<struct<start: int, length: int>>"


def required_bands(similarity: SimilarityConfig, miss_rate: float) -> int:
    """Return the minimum number of bands for a false negative rate of at most `miss_rate` at the threshold."""
    match_prob = (similarity.percent / 100) ** HASHES_PER_BAND
    return next(
        n_bands for n_bands in count(1) if (1 - match_prob) ** n_bands <= miss_rate
    )


def _sketch_paragraphs(
    docs: DataFrame, similarity: SimilarityConfig, min_words: int, n_bands: int
) -> DataFrame:
    """Checkpoint the span, digest, band keys and a unique `item` id for each paragraph of at least `min_words` words."""

    def compute_sketches(chunk: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(chunk["text"], "\n")
        line_numbers = RaggedArray.counting(pc.list_value_length(lines).to_numpy())
        words = WordSpans.of(RaggedArray.utf8(lines.values)).starts
        starts = words.starts - line_numbers.spread(words.starts[line_numbers.starts])
        is_paragraph = words.lengths >= min_words
        paragraphs = lines.values.filter(is_paragraph)
        keys = minhash_band_keys(
            similarity.shingle_hashes(paragraphs), n_bands, HASHES_PER_BAND
        )
        position_columns = (
            line_numbers.spread(chunk["doc_id"].to_numpy()),
            starts,
            starts + words.lengths,
            line_numbers.values,
        )
        return (
            *(column[is_paragraph] for column in position_columns),
            compute_digests(paragraphs),
            keys.to_arrow(),
        )

    sketches = map_texts(
        docs,
        compute_sketches,
        f"{SPAN_SCHEMA}, line int, digest binary, keys array<bigint>",
    )
    return checkpoint_rows(
        sketches.withColumn("item", F.monotonically_increasing_id()),
        "paragraph_sketches",
    )


def find_similar_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = MIN_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return the spans of paragraphs in the same near-duplicate component as one from a document with a smaller id.

    A paragraph is a line of at least `min_words` words. The bands are tuned so that a pair exactly at the threshold
    is missed with probability at most `miss_rate`. Candidates are verified by their exact Jaccard similarity.
    """
    docs = select_texts_with_id(docs)
    sketches = _sketch_paragraphs(
        docs, similarity, min_words, required_bands(similarity, miss_rate)
    )

    def fetch_texts(items: DataFrame) -> DataFrame:
        items_by_doc = sketches.join(items, "item").groupBy("doc_id")
        candidate_docs = join_to_documents(
            docs,
            items_by_doc.agg(F.collect_list(F.struct("item", "line")).alias("wanted")),
        )
        return map_texts(
            candidate_docs, _extract_requested_lines, "item bigint, text string"
        ).distinct()

    distinct_sketches = representatives(sketches)
    roots = cluster_similar_items(
        distinct_sketches.select("item", F.explode("keys").alias("key")),
        fetch_texts,
        similarity,
    )
    components = roots.union(roots.select("root", "root").distinct())
    clustered = distinct_sketches.join(components, "item", "left").where(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = lookup_join(
        sketches,
        clustered.selectExpr("digest", "coalesce(root, item) AS root"),
        ["digest"],
    )
    duplicates = checkpoint_rows(
        duplicates.select("doc_id", "first", "after", "root"), "repeated_paragraphs"
    )
    return _select_duplicate_spans(_with_earliest_doc_id(duplicates, ["root"]))


def _extract_requested_lines(chunk: pa.RecordBatch) -> Columns:
    lines_by_item = {}
    for text, requests in zip(
        as_bytes(chunk["text"]), chunk["wanted"].to_pylist(), strict=True
    ):
        lines = text.split(b"\n")
        lines_by_item.update(
            (request["item"], lines[request["line"]])
            for request in requests
            if request["line"] < len(lines)
        )
    return list(lines_by_item), list(lines_by_item.values())


def _with_earliest_doc_id(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Add an `earliest` column with the smallest `doc_id` among spans with the same `keys`."""
    earliest_docs = spans.groupBy(*keys).agg(F.min("doc_id").alias("earliest"))
    return lookup_join(spans, earliest_docs.hint("shuffle_hash"), keys)


def _select_duplicate_spans(spans: DataFrame) -> DataFrame:
    return spans.where("doc_id > earliest").select("doc_id", "first", "after")


def _hash_word_windows(
    texts: pa.Array, window_size: int
) -> tuple[RaggedArray, RaggedArray]:
    """Return the minimizer and hash of every sliding window of `window_size` words in each text.

    A minimizer is the smallest n-gram hash in a window, where n is two fifths of the window size. Identical windows
    share a minimizer and overlapping windows usually do, so each text has few distinct minimizers.
    """
    word_hashes = WordSpans.folded(texts).hashes()
    word_hashes = word_hashes.where(
        word_hashes.spread(word_hashes.lengths >= window_size)
    )
    ngram_size = max(2 * window_size // 5, 1)
    ngrams = ngram_hashes(word_hashes, ngram_size)
    positions = window_argmin(ngrams, window_size - ngram_size + 1)
    return positions.holding(
        ngrams.values[positions.spread(ngrams.starts) + positions.values]
    ), ngram_hashes(word_hashes, window_size)


def find_exact_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return spans covering every window of `min_words` words that also appears in a document with a smaller id.

    Windows are compared on 126 hash bits, but rarely individually. Consecutive windows with the same minimizer form
    a *segment*. A segment is pruned if no other document has its minimizer, and becomes a single span if an earlier
    document has an identical segment. Only segments that share a minimizer but differ are compared window by window.
    """
    docs = select_texts_with_id(docs)
    schema = f"{SPAN_SCHEMA}, key bigint, hash bigint"

    def extract_segments(chunk: pa.RecordBatch) -> Columns:
        minimizers, hashes = _hash_word_windows(chunk["text"], min_words)
        is_segment_start = minimizers.opens_run()
        starts = RaggedArray.counting(minimizers.lengths).where(is_segment_start)
        segment_windows = RaggedArray(
            hashes.values, np.flatnonzero(np.append(is_segment_start, True))
        )
        ends = starts.values + segment_windows.lengths - 1 + min_words
        return (
            starts.spread(chunk["doc_id"].to_numpy()),
            starts.values,
            ends,
            minimizers.values[is_segment_start],
            segment_windows.sums(np.int64),
        )

    def extract_windows(chunk: pa.RecordBatch) -> Columns:
        minimizers, hashes = _hash_word_windows(chunk["text"], min_words)
        rows = zip(minimizers, chunk["anchors"].to_pylist(), strict=True)
        is_requested = np.concatenate(
            [np.isin(doc_minimizers, requested) for doc_minimizers, requested in rows]
        )
        starts = RaggedArray.counting(minimizers.lengths).where(is_requested)
        spans = (
            starts.spread(chunk["doc_id"].to_numpy()),
            starts.values,
            starts.values + min_words,
        )
        return *spans, minimizers.values[is_requested], hashes.values[is_requested]

    segments = checkpoint_rows(map_texts(docs, extract_segments, schema), "stretches")
    candidates = checkpoint_rows(
        colliding(segments, "doc_id").drop("head"), "shared_stretches"
    )
    candidates = checkpoint_rows(
        _with_earliest_doc_id(candidates, ["key", "hash"]), "dated_stretches"
    )
    unresolved_by_doc = colliding(
        candidates.where("doc_id = earliest"), "doc_id"
    ).groupBy("doc_id")
    windows = map_texts(
        join_to_documents(
            docs, unresolved_by_doc.agg(F.collect_set("key").alias("anchors"))
        ),
        extract_windows,
        schema,
    )
    return _select_duplicate_spans(candidates).unionByName(
        _select_duplicate_spans(
            _with_earliest_doc_id(checkpoint_rows(windows, "runs"), ["key", "hash"])
        )
    )


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, remove_mask: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return `text` without the words in `remove_mask`, and each removed range's start and length in code points.

    Keeps the whitespace on whichever side of a removed range has more line feeds, so paragraphs aren't merged.
    """
    parts = []
    cuts = []
    byte_offset = 0
    char_offset = 0
    for start_word, end_word in np.flatnonzero(
        np.diff(remove_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        start = starts[start_word]
        end = ends[end_word - 1]
        prev_end = ends[start_word - 1] if start_word else start
        next_start = starts[end_word] if end_word < len(starts) else end
        if next_start > end and (
            not start_word
            or text.count(b"\n", prev_end, start) >= text.count(b"\n", end, next_start)
        ):
            end = next_start
        else:
            start = prev_end
        parts.append(text[byte_offset:start])
        cuts.append(
            (char_offset + len(parts[-1].decode()), len(text[start:end].decode()))
        )
        byte_offset, char_offset = end, sum(cuts[-1])
    return b"".join([*parts, text[byte_offset:]]), cuts


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    """Remove each text's spans and return `CLEANED_TEXT_SCHEMA` columns. Spans may overlap, and a list may be null."""
    contents = as_bytes(texts)
    cuts = [[]] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        words = WordSpans.of(RaggedArray.utf8(texts[row : row + 1]))
        n_words = len(words.ends)
        start_counts, end_counts = (
            np.bincount(bounds, minlength=n_words)[:n_words]
            for bounds in spans[row].values.flatten()
        )
        contents[row], cuts[row] = _remove_words(
            contents[row],
            words.starts.values,
            words.ends,
            np.cumsum(start_counts - end_counts) > 0,
        )
    return contents, cuts


def _column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def remove_repeated_passages(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = MIN_WORDS,
    cuts: str = "cuts",
) -> DataFrame:
    """Remove the spans found by `find_similar_paragraphs` and `find_exact_duplicate_spans` from `text`.

    All rows and columns of `docs` are preserved. Of the documents containing a passage, the one with the smallest
    id keeps every occurrence. Matching ignores ASCII case and the whitespace between words. The column named by
    `cuts` replaces any existing column of that name, and holds the `start` and `length` of each removed range in
    code points of the original text.

    Null and fully duplicated texts become empty. Texts with fewer than `min_words` words never change. Duplicate
    rows count as one document and each gets the same result. Rows with a null id pass through unchanged.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    similar_spans = checkpoint_stage(
        docs.sparkSession,
        lambda: find_similar_paragraphs(docs, similarity, min_words),
        "paragraphs",
    )
    exact_spans = checkpoint_stage(
        docs.sparkSession,
        lambda: find_exact_duplicate_spans(docs, min_words),
        "verbatim",
    )
    spans = similar_spans.unionByName(exact_spans).groupBy("doc_id")
    spans = spans.agg(F.collect_set(F.struct("first", "after")).alias("spans"))
    input_docs = docs.drop(cuts)
    passthrough = F.struct(
        *(_column(name) for name in input_docs.columns if name != "text")
    ).alias("others")
    docs_with_spans = join_to_documents(
        input_docs.select("doc_id", passthrough, sanitize_text().alias("text")),
        spans,
        "left",
    )
    output_schema = f"{docs_with_spans.select('others').schema.toNullable().toDDL()}, {CLEANED_TEXT_SCHEMA}"
    cleaned = map_texts(
        docs_with_spans,
        lambda chunk: (chunk["others"], *_remove_spans(chunk["text"], chunk["spans"])),
        output_schema,
    )
    return cleaned.select("others.*", "text", F.col("cuts").alias(cuts)).select(
        *map(_column, [*input_docs.columns, cuts])
    )


def run_repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, returning cleaned texts and removed ranges."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(cuts)) AS n_cuts",
        "aggregate(cuts.length, 0L, (total, length) -> total + length) AS removed_chars",
        "cuts",
    )
