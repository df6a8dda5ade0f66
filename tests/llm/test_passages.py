"""Tests for repeated passage removal against a brute-force comparison of all paragraphs and word n-grams."""

from reelmill.llm import passages
from reelmill.llm.linking import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_components,
    split_words,
)
from tests.support import assert_rows


def reference_passage_removal(texts, min_words):
    removed = set()
    paragraphs = {}
    first_doc_by_ngram = {}
    for doc_id, text in sorted(texts.items()):
        words, line_start = split_words(text), 0
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                != doc_id
            ):
                removed.update(
                    (doc_id, index) for index in range(start, start + min_words)
                )
        for line in (text or "").split("\n"):
            line_end = line_start + len(split_words(line))
            if line_end - line_start >= min_words:
                paragraphs[doc_id, line_start, line_end] = line
            line_start = line_end
    for (doc_id, line_start, line_end), root in brute_force_components(
        paragraphs, SimilarityConfig()
    ).items():
        removed.update(
            (doc_id, index)
            for index in range(line_start, line_end)
            if root[0] != doc_id
        )
    return {
        key: [
            word for n, word in enumerate(split_words(text)) if (key, n) not in removed
        ]
        for key, text in texts.items()
    }


def test_output_matches_brute_force_and_reports_removed_spans(documents):
    generator = TextGenerator(0)
    shared_passages = [
        generator.text(size, "south") for size in (30, 49, 50, 51, 90, 140)
    ] + [generator.prose(6, "south")]

    def make_passage():
        shared_text = generator.choice(shared_passages)
        unique_text = generator.text(generator.randrange(1, 80))
        return generator.choice(
            [
                unique_text,
                shared_text,
                generator.edited(shared_text, generator.randrange(4)),
            ]
        )

    generated = [
        "".join(
            make_passage() + generator.choice([" ", "\n", "\n\n"]) for _ in range(4)
        )
        for _ in range(90)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generated,
                generated[0].upper(),
                f"{generator.text(50_000)} {shared_passages[4]} end",
            ]
        )
    )
    result = passages.remove_repeated_passages(documents(texts.items())).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == reference_passage_removal(texts, 50)
    for row in result:
        remaining_text = texts[row.doc_id] or ""
        for start, length in reversed(row.cuts):
            remaining_text = remaining_text[:start] + remaining_text[start + length :]
        assert remaining_text == row.text


def test_removes_passages_at_any_position_and_preserves_other_text_and_columns(
    documents,
):
    passage = " ".join(f"w{n}" for n in range(60))
    edited = passage.replace("w30", "changed")
    unique_texts = [TextGenerator(seed).text(25) for seed in range(3)]
    cases = [
        (1, f"{passage}\n{passage}", f"{passage}\n{passage}"),
        (2, f"{unique_texts[0]} {passage} after.", f"{unique_texts[0]} after."),
        (3, f"Title\n{edited}\nEnd", "Title\nEnd"),
        (
            4,
            f"{unique_texts[1]} " + passage.replace("0 ", "0\n") + "\nNext",
            f"{unique_texts[1]}\nNext",
        ),
        (5, passage, ""),
        *[(6, f"{passage}  {unique_texts[2]} ", f"{unique_texts[2]} ")] * 2,
        (7, passage.partition(" w49")[0], passage.partition(" w49")[0]),
        (8, None, ""),
        (None, passage, passage),
    ]
    docs = documents([case[:2] for case in cases])
    result = passages.remove_repeated_passages(docs.withColumnRenamed("keys", "cuts"))
    assert result.columns == [*docs.columns[:-1], "cuts"]
    assert_rows(
        result.select("doc_id", "text", "spans"),
        [(doc_id, expected, "extra") for doc_id, _, expected in cases],
    )


def test_lsh_band_count_depends_on_similarity_threshold():
    assert [
        passages.required_bands(SimilarityConfig(5, percent), 1e-4)
        for percent in (70, 80, 100)
    ] == [34, 18, 1]
