"""Synthetic test texts and pure Python reference implementations of the operators."""

import random
from itertools import combinations

import duckdb

from reelmill.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n",
    "x",
    "Two words",
    "TWO\twords ",
    "  It's  spaced \n \n out,   isn't it 　 \x85?  ",
    "nul \0 and \x1c \x1f controls",
    "ÉCOLE école İstanbul ΣΑΣ",
    "漢字かな交じり文 🙂👩‍👩‍👧 \U0010ffff é",
    "▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|>",
    "1234 5.678 ---- ...." + " " * 41 + "end",
]
SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "st", "wh", "ly"],
    "south": ["ción", "ñ", "os", "ue", "rr", "ado", "ja", "í"],
    "east": ["sch", "ü", "keit", "pf", "ung", "tz", "ei", "ß"],
}


class TextGenerator(random.Random):
    """Random generator of synthetic words, prose and near-duplicate texts."""

    def words(self, count, language="north"):
        return [
            "".join(self.choices(SYLLABLES[language], k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count, language="north"):
        return " ".join(self.words(count, language))

    def prose(self, num_lines, language="north"):
        def make_line():
            sentences = (
                self.text(self.randint(4, 14), language)
                for _ in range(self.randint(1, 5))
            )
            return " ".join(f"{sentence.capitalize()}." for sentence in sentences)

        return "\n".join(make_line() for _ in range(num_lines))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.randrange(10**9)}"
        return " ".join(words)


def split_words(text):
    return (text or "").encode().lower().split()


def get_shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(texts, similarity):
    """Map each key of `texts` to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    shingles = {
        key: get_shingles(text, similarity.words) for key, text in texts.items()
    }
    components = {key: {key} for key in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(members) for key, members in components.items()}


def query_documents(data_dir, query):
    """Run a DuckDB query on the documents table in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        result = connection.sql(query)
        return result.columns, result.fetchall()
