"""Conversions between Arrow columns and numpy arrays, and run-length indexing helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
Lengths = np.ndarray | list[int]


class PackedColumns:
    """Numeric arrays serialised as binary columns, for intermediate data passed between tasks.

    The JVM copies bytes in bulk, but converts an array column element by element.
    """

    def __init__(self, **dtypes: type):
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(f"{name} binary" for name in dtypes)

    def pack(self, **arrays: tuple[np.ndarray, Lengths]) -> dict[str, pa.Array]:
        """Split each array into consecutive binary values with the given element counts."""
        columns = {}
        for name, (values, lengths) in arrays.items():
            data = np.ascontiguousarray(values, self._types[name]).ravel()
            offsets = _lengths_to_offsets(np.multiply(lengths, data.itemsize))
            buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        return columns

    def values(self, batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
        """Unpack a binary column into one flat array, in row order."""
        chunks = pa.chunked_array(batch[name]).cast(pa.large_binary()).chunks
        column = chunks[0] if len(chunks) == 1 else pa.concat_arrays(chunks)
        _, offsets, data = column.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [column.offset, column.offset + len(column)]
        ]
        return np.frombuffer(data[start:end], self._types[name])

    def lengths(self, batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
        """Return the number of elements in each row of a binary column."""
        n_bytes = pc.binary_length(batch[name]).to_numpy().astype(np.int64)
        return n_bytes // self._types[name].itemsize


def list_values(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a numpy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list in a column, treating null lists as empty."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_lists(values: np.ndarray | pa.Array, lengths: Lengths) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    flat = values if isinstance(values, pa.Array) else pa.array(values.ravel())
    return pa.ListArray.from_arrays(_lengths_to_offsets(lengths), flat)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return list_values(column).astype(np.float64).reshape(len(column), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an ``array<float>`` column."""
    return to_lists(matrix.astype(np.float32), np.full(*matrix.shape))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row of a matrix to unit L2 norm. All-zero rows are unchanged."""
    norms = np.sqrt(np.vecdot(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def stable_argsort(indexes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Downcasting lets numpy use radix sort."""
    return np.argsort(
        indexes.astype(np.min_scalar_type(indexes.max(initial=0))), kind="stable"
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def offsets_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run: lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def uniform(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform values in [0, 1) per 64-bit seed, determined only by that seed.

    This is the SplitMix64 generator (Steele, Lea and Flood, 2014), vectorised across seeds.
    """
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.astype(np.uint64)[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _lengths_to_offsets(lengths: Lengths) -> pa.Int32Array:
    return pa.array(
        np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), pa.int32()
    )
