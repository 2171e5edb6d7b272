"""Helpers for row-wise Arrow UDFs and for splitting and slicing text within a task."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Long texts are processed in chunks of roughly this size to bound memory usage.
PIECE_SIZE = 1 << 20

_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def map_rows(
    fn_factory: Callable[[], Callable], result_type: str, *columns: Column | str
) -> Column:
    """Apply a function to the values of each row, in Arrow batches.

    ``fn_factory`` is called once per task and returns the function to apply.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = fn_factory()
        for batch in batches:
            rows = zip(*batch.flatten())
            yield pa.array(
                [row_fn(*(value.as_py() for value in row)) for row in rows], arrow_type
            )

    # Mark the UDF nondeterministic, or the optimiser duplicates it in every filter on its result.
    return arrow_udf(map_batches, data_type).asNondeterministic()(struct(*columns))


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split ``text`` on ASCII whitespace, yielding one list of words per chunk."""
    start = 0
    while start < len(text):
        end = _WORD_END_PATTERN.search(text, start + PIECE_SIZE).end()
        yield text[start:end].split()
        start = end


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given spans from ``text``. The spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
