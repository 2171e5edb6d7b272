"""Task-local steps of prefix-free parsing (Boucher et al., 2019).

A *trigger* is a fixed-width substring selected by its rolling hashes, regardless of its position. A
*phrase* runs from one trigger to the end of the next. No phrase suffix that contains its whole
closing trigger is a prefix of another. Two corpus suffixes are therefore ordered by their phrase
suffixes in the *dictionary* of distinct phrases, with ties broken by the sequences of phrases that
follow in the *parse*.

Triggers here are closed syncmers (Edgar, 2021): substrings whose minimum rolling hash is at either
end. Unlike selecting hashes that are zero modulo some number, this guarantees a trigger in every
window of ``depth`` bytes, which bounds the phrase length for any input.
"""

import numpy as np

from reelrank.kernels.arrays import offsets_in_runs, find_runs

_HASH_BASE = np.uint32(0x9E3779B1)
# Number of suffixes compared bytewise per batch.
_COMPARISON_BATCH_SIZE = 1 << 16


def trigger_width(depth: int) -> int:
    """Return the largest width that guarantees a trigger in every window of ``depth`` bytes."""
    return (depth + _hash_window_size(depth) + 1) // 2


def find_triggers(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all triggers in ``text``."""
    data = np.frombuffer(text, np.uint8)
    window_size = _hash_window_size(depth)
    width = trigger_width(depth)
    if len(data) < width:
        return np.empty(0, np.int64)
    hashes = np.zeros(len(data) - window_size + 1, np.uint32)
    for offset in range(window_size):
        hashes += data[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    n_windows = width - window_size + 1
    minima, n_covered = hashes, 1
    while step := min(n_covered, n_windows - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[n_windows - 1 :])
    )


def compute_suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling.

    Suffixes do not cross string boundaries, and equal suffixes share a rank.
    """
    remaining = np.repeat(lengths, lengths) - offsets_in_runs(lengths)
    ranks, step = symbols.astype(np.int64), 1
    while step < lengths.max():
        next_ranks = np.where(remaining > step, np.roll(ranks, -step) + 1, 0)
        ranks = ranks * (ranks.max() + 2) + next_ranks
        step *= 2
        if ranks.max() >= 1 << 31 or step >= lengths.max():
            ranks = np.unique(ranks, return_inverse=True)[1]
    return ranks


def find_repeated_suffixes(
    contexts: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context index and offset of each suffix whose first ``depth`` bytes occur earlier.

    ``contexts`` must be in corpus order and in the format that :func:`sort_suffixes` expects.
    """
    context_ids, offsets, order, phrase_ranks = sort_suffixes(contexts, depth)
    text = b"".join(contexts)
    lengths = _lengths(contexts)
    prefixes = np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=(1,))
    starts = ((np.cumsum(lengths) - lengths)[context_ids] + offsets)[order]

    is_new_prefix = np.ones(len(order), bool)
    ties = np.flatnonzero(np.diff(phrase_ranks[order]) == 0) + 1
    for batch in np.array_split(ties, len(ties) // _COMPARISON_BATCH_SIZE + 1):
        is_new_prefix[batch] = prefixes[starts[batch]] != prefixes[starts[batch - 1]]
    is_repeat = np.ones(len(order), bool)
    is_repeat[np.minimum.reduceat(order, np.flatnonzero(is_new_prefix))] = False
    return context_ids[is_repeat], offsets[is_repeat]


def sort_suffixes(contexts: list[bytes], depth: int) -> tuple[np.ndarray, ...]:
    """Sort corpus suffixes by combining the suffix arrays of the dictionary and the parse.

    A *context* is a phrase without its first byte, followed by the text up to ``depth`` bytes from
    the start of its closing trigger. It represents the suffixes whose first ``depth`` bytes it
    contains. Returns the suffixes' context indices, offsets, sort order and dictionary ranks.
    """
    text = b"".join(contexts)
    lengths = _lengths(contexts)
    width = trigger_width(depth)
    ends = np.cumsum(lengths)
    triggers = find_triggers(text, depth)
    trigger_context_ids = np.searchsorted(ends, triggers, "right")
    is_inside = triggers + width <= ends[trigger_context_ids]
    triggers, (first, n_triggers) = triggers[is_inside], find_runs(
        trigger_context_ids[is_inside]
    )

    dictionary, phrase_ids = _build_phrase_dictionary(
        text, ends - lengths, triggers[first] + width
    )
    phrase_lengths = _lengths(dictionary)
    dictionary_ranks = compute_suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), phrase_lengths
    )

    phrase_ends = np.roll(triggers, -1) + width
    phrase_ends[first + n_triggers - 1] = ends
    parse_ranks = compute_suffix_ranks(
        _build_phrase_dictionary(text, triggers, phrase_ends)[1], n_triggers
    )[first]

    n_suffixes = lengths - depth + 1
    context_ids = np.repeat(np.arange(len(contexts)), n_suffixes)
    offsets = offsets_in_runs(n_suffixes)
    phrase_starts = np.cumsum(phrase_lengths) - phrase_lengths
    phrase_ranks = dictionary_ranks[phrase_starts[phrase_ids][context_ids] + offsets]
    order = np.argsort(phrase_ranks * len(triggers) + parse_ranks[context_ids])
    return context_ids, offsets, order, phrase_ranks


def _build_phrase_dictionary(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the sorted distinct phrases and each input phrase's index in that list."""
    phrases = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    phrase_to_id = {phrase: index for index, phrase in enumerate(sorted(set(phrases)))}
    return list(phrase_to_id), np.array([phrase_to_id[phrase] for phrase in phrases])


def _lengths(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _hash_window_size(depth: int) -> int:
    return max(1, min(8, depth // 4))
