"""Word splitting, rolling hashes and MinHash over a chunk of texts. Hashes are non-negative and machine-independent."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.ragged import RaggedArray

# The golden ratio constant and the two multipliers of the SplitMix64 generator.
BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers into 63-bit hashes."""
    mixed = values.view(np.uint64)
    for multiplier in MIX_MULTIPLIERS:
        mixed = mixed ^ (mixed >> 30)
        mixed *= multiplier
    mixed >>= 1
    return mixed.view(np.int64)


@dataclass(frozen=True)
class WordSpans:
    """Spans of the ASCII-whitespace-delimited words in `text`; `starts` and `ends` are offsets into its flat values."""

    text: RaggedArray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def of(cls, text: RaggedArray) -> WordSpans:
        is_whitespace = (text.values == 32) | (text.values - 9 < 5)
        is_row_start = text.opens_row()
        starts = np.flatnonzero(
            ~is_whitespace & (is_row_start | np.roll(is_whitespace, 1))
        )
        ends = (
            np.flatnonzero(~is_whitespace & np.roll(is_row_start | is_whitespace, -1))
            + 1
        )
        return cls(
            text, RaggedArray(starts, np.searchsorted(starts, text.bounds)), ends
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> WordSpans:
        """Return the word spans of `texts` after lowercasing ASCII letters."""
        return cls.of(RaggedArray.utf8(pc.ascii_lower(texts)))

    def hashes(self) -> RaggedArray:
        """Hash each word, reading eight bytes at a time."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        blocks = RaggedArray.counting((self.ends - self.starts.values + 7) >> 3)
        offsets = blocks.spread(self.starts.values) + 8 * blocks.values
        remaining = (blocks.spread(self.ends) - offsets).view(np.uint64)
        masked_blocks = uint64_windows[offsets] & (
            ~np.uint64(0) >> (64 - 8 * np.minimum(remaining, 8))
        )
        return self.starts.holding(
            mix_hash(
                blocks.holding(mix_hash(masked_blocks + remaining * BASE)).sums(
                    np.int64
                )
            )
        )


def ngram_hashes(rows: RaggedArray, ngram_size: int) -> RaggedArray:
    """Compute a rolling polynomial hash of each n-gram. A non-empty row shorter than `ngram_size` is one n-gram."""
    count = len(rows.values)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(rows.values.astype(np.uint64) * _powers(BASE, count), out=prefix_sums[1:])
    ngrams = RaggedArray.counting(window_counts(rows.lengths, ngram_size))
    starts = ngrams.spread(rows.starts) + ngrams.values
    sizes = ngrams.spread(np.minimum(rows.lengths, ngram_size))
    sums = (prefix_sums[starts + sizes] - prefix_sums[starts]) * _powers(
        INVERSE_BASE, count
    )[starts]
    return ngrams.holding(mix_hash(sums * BASE + sizes.view(np.uint64)))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def window_counts(lengths: np.ndarray, window_size: int) -> np.ndarray:
    """Count the sliding windows for each row length. A non-empty row shorter than `window_size` is one window."""
    return np.maximum(lengths - window_size + 1, lengths > 0)


def window_argmin(hashes: RaggedArray, window_size: int) -> RaggedArray:
    """Return the row-relative index of the minimum hash in each sliding window, choosing the rightmost on ties."""
    windows = RaggedArray.counting(window_counts(hashes.lengths, window_size))
    padding = np.where(
        hashes.lengths > 0, np.maximum(window_size - hashes.lengths, 0), 0
    )
    minima = np.insert(
        hashes.values.view(np.uint64), np.repeat(hashes.ends, padding), ~np.uint64(0)
    )
    starts = RaggedArray.of(minima, hashes.lengths + padding).starts
    offsets = np.zeros(len(minima), np.min_scalar_type(window_size))
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        offsets = offsets[:-step] + (minima[step:] <= minima[:-step]) * (
            offsets[step:] + step - offsets[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return windows.holding(
        windows.values + offsets[windows.spread(starts) + windows.values]
    )


def minhash_band_keys(
    shingles: RaggedArray, num_bands: int, hashes_per_band: int
) -> RaggedArray:
    """Compute `num_bands` LSH keys per shingle set, each from `hashes_per_band` MinHash values; none for empty sets.

    Two sets match in a band with probability equal to their Jaccard similarity to the power of `hashes_per_band`.
    Each band is seeded differently, so keys can be compared without their band index.
    """
    is_nonempty = shingles.lengths > 0
    starts = shingles.starts[is_nonempty]
    values = (shingles.values >> 31).astype(np.uint32)
    multipliers = (
        mix_hash(np.arange(1, num_bands * hashes_per_band + 1)) >> 31
    ).astype(np.uint32) | 1
    keys = np.tile(mix_hash(np.arange(1, num_bands + 1))[:, None], len(starts))
    for index, multiplier in enumerate(multipliers):
        band = index // hashes_per_band
        keys[band] = mix_hash(
            keys[band] + np.minimum.reduceat(values * multiplier, starts)
        )
    return RaggedArray.of(keys.T.ravel(), is_nonempty * num_bands)
