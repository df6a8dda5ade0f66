"""Tests for block-based exact deduplication against a reference that groups by the full text."""

import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from reelmill.llm import exact_copies
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows


def reference_duplicate_groups(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub("[ \t-\r]", "", text or "")].add((-len(text or ""), doc_id))
    for group in groups.values():
        _, keep_id = min(group)
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for _, doc_id in group
        )


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_only_equal_texts_despite_hash_collisions(
    documents, settings, monkeypatch, colliding
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    if colliding:
        monkeypatch.setattr(
            exact_copies, "sort_key", lambda value: F.pmod(F.xxhash64(value), 2)
        )
    texts = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product(["a", "aaa", "é", " "], repeat=length)
    ]
    rows = [
        *enumerate(["", None, *texts, *["a a\té\naaa"] * 400]),
        (9, texts[7]),
        (None, "a"),
    ]
    assert_rows(
        exact_copies.find_exact_duplicate_groups(documents(rows), block_bytes=2),
        reference_duplicate_groups(rows),
    )


def test_dedup_keeps_single_character_variants_and_longest_duplicate(documents):
    long_text = TextGenerator(0).text(20_000)
    variants = (
        long_text.replace(" ", " \n"),
        long_text + "!",
        long_text[:60_000] + "!" + long_text[60_001:],
    )
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text, *variants]))
    docs = documents([*rows, *rows[-3:], (None, "No id")])
    result = exact_copies.drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(
        result.select("doc_id", "text"),
        [rows[row[0]] for row in reference_duplicate_groups(rows) if row[3]],
    )
