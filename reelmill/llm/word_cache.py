"""A cache that avoids re-tokenizing repeated words, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from reelmill.llm.ragged import RaggedArray

# Every lookup rehashes the cached words, so it takes this much text per call to amortize the cost.
LOOKUP_BYTES = 4 << 20
CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 4_096

ID_LIST_TYPE = pa.list_(pa.int32())


class WordCache:
    """Caches token ids for the first words seen, which include the common ones, in about `most_bytes` of Arrow memory."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        most_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(
        self, text: RaggedArray, is_word_start: np.ndarray, eos_id: int
    ) -> RaggedArray:
        """Tokenize each row of UTF-8 bytes, splitting it into words at `is_word_start`, and append `eos_id`."""
        word_offsets = np.flatnonzero(
            np.append(is_word_start | text.opens_row(), True)
        ).astype(np.int32)
        ids = self._look_up(
            pa.StringArray.from_buffers(
                len(word_offsets) - 1,
                pa.py_buffer(word_offsets),
                pa.py_buffer(text.values),
            )
        )
        # The lookup's hash table is far larger than the cache, and Arrow would otherwise retain its memory.
        pa.default_memory_pool().release_unused()
        bounds = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text.bounds)]
        return RaggedArray(
            np.insert(ids.values.to_numpy(), bounds[1:], eos_id),
            bounds + np.arange(len(bounds)),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        unique_words = dict_encoded.dictionary
        uncached_batches = (
            unique_words.slice(start, WORDS_PER_CALL)
            for start in range(num_cached, len(unique_words), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, uncached_batches)])
        capacity = (
            len(unique_words)
            * self._most_bytes
            // max(unique_words.nbytes + ids.nbytes, self._most_bytes)
        )
        self._words, self._ids = unique_words[:capacity], ids[:capacity]
        return ids.take(dict_encoded.indices[num_cached:])
