"""Token ids from a byte-level BPE file of the `tokenizers` library."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from reelmill.llm.ragged import RaggedArray
from reelmill.llm.word_cache import WordCache


def _byte_mask(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# A character that starts with one of these bytes is no white space, in ASCII or beyond.
VISIBLE_LEAD_BYTE_MASK = _byte_mask({*range(0x21, 0x100)} - {0xC2, 0xE1, 0xE2, 0xE3})
LETTER_MASK = _byte_mask(string.ascii_letters.encode())
DELIMITERS = " .,\n"
WORDS_PER_RUN = 64


class BytePairEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, and asks it only about new words.

    Texts are cut only where the byte-level split pattern always starts a token. As in the library, the string of a
    special token in a text becomes that token.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        if (
            self._tokenizer.normalizer is not None
            or not (
                isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
            )
            or splitter.add_prefix_space
            or any(
                token.lstrip or token.rstrip or set(DELIMITERS) & set(token.content)
                for token in added.values()
            )
            or not vocabulary.keys() >= set(splitter.alphabet())
        ):
            raise ValueError(
                "only plain byte-level tokenizers, whose tokens never span words, are supported"
            )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """The ids of each text, followed by `end_id`."""
        text = RaggedArray.utf8(texts)
        return self._cache.encode(text, _mark_word_starts(text), end_id)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of words as one text, which halves the library's time, and cut the ids by their bytes."""
        text = RaggedArray.utf8(words)
        second = text.values[np.minimum(text.starts + 1, text.ends - 1)]
        joins = (text.values[text.starts] == ord(" ")) & VISIBLE_LEAD_BYTE_MASK[second]
        joins[::WORDS_PER_RUN] = False
        runs = [
            run.tobytes().decode()
            for run in RaggedArray(text.values, text.bounds[np.append(~joins, True)])
        ]
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), text.bounds, side="right"
            ),
        ).to_arrow()


def _mark_word_starts(text: RaggedArray) -> np.ndarray:
    """Mark a space before a visible character, any of `MARKS` after a letter, and a word on the line after a dot."""
    marks = np.flatnonzero(
        np.logical_or.reduce([text.values == mark for mark in DELIMITERS.encode()])
    )
    first = text.opens_row()
    mark = text.values[marks]
    before = text.values[marks - 1]
    following = (marks + 1) % max(len(first), 1)
    visible_next = VISIBLE_LEAD_BYTE_MASK[text.values[following]] & ~first[following]
    opens = first.copy()
    opens[marks] |= LETTER_MASK[before] | ((mark == ord(" ")) & visible_next)
    opens[following[(before == ord(".")) & (mark == ord("\n")) & visible_next]] = True
    return opens


@lru_cache(maxsize=1)
def byte_pair_encoder(definition: str) -> BytePairEncoder:
    """The encoder for the content of a tokenizer file; a worker keeps it, with its cache, from task to task."""
    return BytePairEncoder(definition)
