"""Fixtures for the training-data operators. TOKENIZER_DIR points to the public tokenizer vocabularies."""

import pytest
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key item head root name value hash line lines score ids row shard slot spans others weight keys".split()


@pytest.fixture
def documents(table):
    """Build a three-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""

    def make_documents(rows):
        docs = table("doc_id bigint, text string", *rows).repartition(3)
        return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))

    return make_documents
