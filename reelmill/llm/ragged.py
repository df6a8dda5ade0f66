"""Variable-length rows backed by one flat NumPy array, for vectorized operations on a chunk of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def counting(cls, lengths: np.ndarray) -> RaggedArray:
        """Build a ragged array where row i is `arange(lengths[i])`."""
        indices = cls.of(np.arange(lengths.sum()), lengths)
        return indices.holding(indices.values - indices.spread(indices.starts))

    @classmethod
    def utf8(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of each text's UTF-8 bytes. Texts must be non-null."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def code_points(cls, texts: pa.Array) -> RaggedArray:
        """Return each text's Unicode code points. Texts must be non-null."""
        joined = cls.utf8(texts).values.tobytes().decode()
        return cls.of(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"),
            pc.utf8_length(texts).to_numpy(),
        )

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.bounds[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row boundaries and the given values."""
        return RaggedArray(values, self.bounds)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(row_values, self.lengths)

    def opens_row(self) -> np.ndarray:
        """Return a boolean mask marking the first value of each row."""
        is_row_start = np.zeros(len(self.values) + 1, bool)
        is_row_start[self.bounds] = True
        return is_row_start[:-1]

    def opens_run(self) -> np.ndarray:
        """Return a boolean mask marking values that start a row or differ from the previous value."""
        return self.opens_row() | (self.values != np.roll(self.values, 1))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def without_runs(self) -> RaggedArray:
        """Remove consecutive duplicates within each row."""
        return self.where(self.opens_run())

    def distinct(self) -> RaggedArray:
        """Return the sorted, distinct values of each row."""
        rows = self.holding(self.values.copy())
        for row in rows:
            row.sort()
        return rows.without_runs()

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=dtype
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
