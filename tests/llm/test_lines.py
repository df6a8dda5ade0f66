"""Tests for line deduplication against a Python reference, and for the Bloom filters that select candidate lines."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import lines
from reelmill.llm.corpus import select_texts_with_id
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows

FOOTER = "All rights reserved by nobody in particular"


def reference_line_removal(rows, choose_keep_id):
    def normalize(line):
        return line.encode().strip().lower().decode()

    rows = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in rows:
        for line in doc_lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_ids = {
        line: choose_keep_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, doc_lines in rows:
        retained_lines = [
            line
            for line in doc_lines
            if keep_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(doc_lines), len(doc_lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("keep", "choose", "most_broadcast"), [("first", min, 0), ("last", max, 10**6)]
)
def test_duplicate_lines_are_kept_in_only_one_document(
    documents, monkeypatch, settings, keep, choose, most_broadcast
):
    monkeypatch.setattr(lines, "MOST_BROADCAST_WORDS", most_broadcast)
    monkeypatch.setattr(lines, "MOST_BROADCAST_LINES", most_broadcast)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generator = TextGenerator(0)
    shared_lines = [
        FOOTER,
        f"\t {FOOTER.upper()}\r",
        f" {FOOTER}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        " " * 50,
        "",
    ]
    texts = [
        "\n".join(generator.choices([*shared_lines, generator.text(12)], k=3))
        for _ in range(60)
    ]
    texts += [f"{'four' * 10}\n{'five' * 10}\n{'four' * 10}"] * 4 + [
        "five" * 10,
        "\n".join([FOOTER, "x"] * 50_000),
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    rows += [rows[-3], rows[20], (None, "four" * 10)]
    assert_rows(
        lines.remove_duplicate_lines(documents(rows), keep=keep),
        reference_line_removal(rows, choose),
    )


@pytest.mark.parametrize(
    ("lines_per_word", "most_suspects"), [(lines.LINES_PER_WORD, 130), (10**6, 5_100)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    documents, lines_per_word, most_suspects
):
    rows = [(doc_id, f"{FOOTER} {doc_id % 5_050}") for doc_id in range(5_100)]
    docs = select_texts_with_id(documents(rows))
    candidate_ids = {
        row.doc_id for row in lines.suspected_lines(docs, 40, lines_per_word).collect()
    }
    assert (
        candidate_ids >= {*range(50), *range(5_050, 5_100)}
        and len(candidate_ids) <= most_suspects
    )


def test_bloom_filters_merge_across_batches():
    rows = [(1, 0b0011, 0), (1, 0b0110, 0), (2, 0b0001, 0), (2, 0b0010, 0)]
    rows += [(2, 0b1100, 0b1000), (2, 0b0001, 0), (3, 1, 0)]
    batch = pa.record_batch(
        list(map(list, zip(*rows, strict=True))), names=["word", "once", "twice"]
    )
    merged = np.hstack(
        list(lines.merge_filters(iter([batch[:3], batch[3:4], batch[4:]])))
    )
    assert merged.T.tolist() == [[1, 0b0111, 0b0010], [2, 0b1111, 0b1001], [3, 1, 0]]
