"""Encode a corpus's prefix-free parse as fixed-size entries, which are sorted instead of the text.

An *entry* represents ``count`` consecutive suffixes, beginning at ``start``, within one occurrence
of a phrase. ``trigger`` is a hash of the phrase's closing trigger, and ``name`` is a fingerprint of
the phrase and its continuation up to the comparison depth. Sorting assigns each entry a state.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelrank.kernels.arrays import PackedColumns, stable_argsort, find_runs
from reelrank.llm import row_functions
from reelrank.llm.prefix_free import find_triggers, trigger_width

# Number of entries a task buffers for the map-side combine before the shuffle.
COMBINED_ENTRIES = 400_000

# ALONE: no different phrase or continuation has this trigger, so all its suffixes are new.
# SHARED: different phrases or continuations share the trigger, so their suffixes must be sorted.
# REPEAT: the same phrase with the same continuation occurs earlier, so all its suffixes repeat.
# SAME_ROW: an exact duplicate of another entry, produced by a duplicate input row.
ALONE, SHARED, REPEAT, SAME_ROW = range(4)

SPAN_SCHEMA = "doc_id bigint, variant int, start int, count int"
RESOLVED_SCHEMA = f"{SPAN_SCHEMA}, state tinyint, trigger int"

_SPAN_DTYPES = {
    "doc_id": np.int64,
    "variant": np.int32,
    "start": np.int32,
    "count": np.int32,
}
_ENTRY_DTYPES = _SPAN_DTYPES | {
    "state": np.int8,
    "name": np.uint64,
    "trigger": np.uint64,
}
# The upper 32 bits of the trigger hash select the bucket, so only the lower 32 are shuffled.
_CELLS = PackedColumns(**_ENTRY_DTYPES | {"trigger": np.int32})
_TEXTS = PackedColumns(text=np.uint8)

CELL_SCHEMA = f"bucket int, {_CELLS.schema}"

Entries = dict[str, np.ndarray]


def parse_documents(
    batches: Iterable[pa.RecordBatch], depth: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Parse rows of ``doc_id``, ``variant`` and ``text`` into entries packed by bucket."""
    buffered = []
    for batch in batches:
        for entries in _parse_batch(batch, depth):
            buffered.append(entries)
            if sum(len(entries["start"]) for entries in buffered) >= COMBINED_ENTRIES:
                yield _partition_entries(_concatenate(buffered), n_buckets)
                buffered = []
    if buffered:
        yield _partition_entries(_concatenate(buffered), n_buckets)


def sort_bucket(cells: pa.Table) -> pa.Table:
    """Resolve the entry states in one bucket and return its SHARED and REPEAT entries."""
    entries = {name: _CELLS.values(cells, name) for name in _ENTRY_DTYPES}
    is_unresolved = entries["state"] != REPEAT
    entries["state"] = state = entries["state"].copy()
    state[is_unresolved] = _resolve_entry_states(_take(entries, is_unresolved))[0]
    del entries["name"]
    return pa.table(_take(entries, (state == SHARED) | (state == REPEAT)))


def merge_adjacent_spans(spans: Entries) -> Entries:
    """Merge consecutive suffix spans that are contiguous within the same document variant."""
    is_first = _run_start_mask(spans["doc_id"]) | _run_start_mask(spans["variant"])
    is_first[1:] |= spans["start"][1:] != (spans["start"] + spans["count"])[:-1]
    counts = np.add.reduceat(spans["count"], np.flatnonzero(is_first), dtype=np.int32)
    return _take(spans, is_first) | {"count": counts}


def _parse_batch(batch: pa.RecordBatch, depth: int) -> Iterator[Entries]:
    data = _TEXTS.values(batch, "text")
    row_offsets = np.concatenate(([0], np.cumsum(_TEXTS.lengths(batch, "text"))))
    for chunk_start in range(0, len(data), row_functions.PIECE_SIZE):
        # Overlap chunks by ``depth`` bytes on each side so chunking does not change the entries.
        base = max(0, chunk_start - depth)
        chunk_end = chunk_start + row_functions.PIECE_SIZE
        text = data[base : chunk_end + depth].tobytes()
        trigger = find_triggers(text, depth) + base
        row = np.searchsorted(row_offsets, trigger, "right") - 1
        start = np.maximum(np.concatenate(([base], trigger + 1))[:-1], row_offsets[row])
        end = np.minimum(trigger + depth, row_offsets[row + 1])
        is_entry = (
            (trigger >= chunk_start) & (trigger < chunk_end) & (end - start >= depth)
        )
        trigger, row, start, end = (
            values[is_entry] for values in (trigger, row, start, end)
        )
        yield {
            "doc_id": batch["doc_id"].to_numpy()[row],
            "variant": batch["variant"].to_numpy()[row],
            "start": (start - row_offsets[row]).astype(np.int32),
            "count": (trigger - start + 1).astype(np.int32),
            "state": np.full(len(row), ALONE, np.int8),
            "name": _hash_substrings(text, start - base, end - base),
            "trigger": _hash_substrings(
                text, trigger - base, trigger - base + trigger_width(depth)
            ),
        }


def _partition_entries(entries: Entries, n_buckets: int) -> pa.RecordBatch:
    """Resolve entry states locally (a map-side combine) and pack the entries by bucket.

    Only the first entry per trigger goes to that trigger's bucket. The rest are already known to be
    shared or repeated, and are distributed evenly to avoid skew from very common passages.
    """
    entries["state"], is_first = _resolve_entry_states(entries)
    representatives = _take(entries, is_first)
    shared = _take(entries, ~is_first & (entries["state"] == SHARED))
    repeats = merge_adjacent_spans(_take(entries, entries["state"] == REPEAT))
    bucket_keys = (
        representatives["trigger"] >> 32,
        shared["name"],
        np.arange(len(repeats["start"])),
    )
    bucket = np.concatenate(
        [(keys % n_buckets).astype(np.int32) for keys in bucket_keys]
    )
    order = stable_argsort(bucket)
    starts, sizes = find_runs(bucket[order])
    sorted_entries = _take(_concatenate([representatives, shared, repeats]), order)
    cells = _CELLS.pack(
        **{name: (sorted_entries[name], sizes) for name in _ENTRY_DTYPES}
    )
    return pa.record_batch({"bucket": bucket[order][starts], **cells})


def _resolve_entry_states(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's new state and a mask of the entries that sort first for their trigger."""
    order = np.lexsort(
        [entries[key] for key in ("start", "variant", "doc_id", "name", "trigger")]
    )

    def any_changed(*fields: str) -> np.ndarray:
        return np.any(
            [_run_start_mask(entries[field][order]) for field in fields], axis=0
        )

    is_new_trigger = any_changed("trigger")
    is_new_fingerprint = is_new_trigger | any_changed("name")
    group_ids = np.cumsum(is_new_trigger)
    is_shared = (is_new_fingerprint & ~is_new_trigger) | (
        entries["state"][order] == SHARED
    )
    state = np.empty(len(order), np.int8)
    is_first = np.empty(len(order), bool)
    state[order] = np.where(
        is_new_fingerprint,
        np.where(np.isin(group_ids, group_ids[is_shared]), SHARED, ALONE),
        np.where(any_changed("doc_id", "variant", "start"), REPEAT, SAME_ROW),
    )
    is_first[order] = is_new_trigger
    return state, is_first


def _hash_substrings(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _take(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}


def _concatenate(parts: list[Entries]) -> Entries:
    return {
        name: np.concatenate([part[name] for part in parts]) for name in _ENTRY_DTYPES
    }
