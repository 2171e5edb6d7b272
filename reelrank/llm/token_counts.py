"""Count SentencePiece tokens without materialising the token sequence.

An Aho-Corasick automaton finds vocabulary matches, and dynamic programming selects the match that
ends each prefix. Each prefix stores only its token count and the state needed for the next step, so
no lattice or backtracking is required.

For a unigram model (Kudo, 2018), the match with the best Viterbi score is selected. A BPE model has
no best path, but exactly one match can follow the last piece of the preceding prefix (Berglund and
van der Merwe, 2023).
"""

import heapq
import math
import os
import re
import string
from collections import deque
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from reelrank.llm import row_functions
from reelrank.llm.columns import text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
# Per-worker cache limits: the number of words or piece pairs, and the length of a cached word.
MAX_REMEMBERED = 500_000
MAX_CACHED_WORD_LENGTH = 64

# Unknown characters score this much below the rarest piece, as in SentencePiece and tokenizers.
_UNKNOWN_PENALTY = 10.0
# The normaliser replaces spaces with this marker.
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_PATTERN = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_WORD_END_PATTERN = re.compile(rf"(?<!{_SPACE})(?={_SPACE})|\Z")
_NO_PATH = (-math.inf, 0, False)


def count_tokens(
    docs: DataFrame, model_path: str | None = None, as_unigram: bool = False
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each ``text``.

    ``model_path`` points to a SentencePiece unigram or BPE model on the driver, and defaults to a
    model in ``TOKENIZER_DIR``. Set ``as_unigram`` to use the highest-scoring segmentation even for
    a BPE model. User-defined symbols are treated as ordinary pieces.

    Null and empty texts have zero tokens, and no BOS or EOS token is added. Control token strings
    are treated as plain text. Rows are processed independently, without a shuffle.
    """
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    # Python workers reuse broadcast values across tasks, which also preserves the counter's cache.
    broadcast = docs.sparkSession.sparkContext.broadcast({"model": model})

    def get_count_fn() -> Callable[[bytes], int]:
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = TokenCounter(
                broadcast.value["model"], as_unigram
            )
        return broadcast.value["counter"].count

    return docs.withColumn(
        "n_tokens", row_functions.map_rows(get_count_fn, "bigint", text_bytes())
    )


class TokenCounter(dict):
    """Counts tokens for a SentencePiece model and caches the counts of recently seen words.

    An out-of-vocabulary character may be encoded as unknown. This costs one token per byte if the
    model has byte fallback, and otherwise one token per run of consecutive unknown characters.
    """

    def __init__(self, model: bytes, as_unigram: bool = False):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._scores = scores = {
            processor.id_to_piece(id_): processor.get_score(id_)
            for id_ in ids
            if not any(is_special(id_) for is_special in special_checks)
        }
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (piece, len(piece), score, 1, False))
        self._matcher.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = any(map(processor.is_byte, ids))
        # Words can be counted independently unless a piece or unknown run can cross a boundary.
        self._words_are_independent = _SPACE in scores and all(
            map(_WORD_PATTERN.fullmatch, scores)
        )
        self._lines_are_independent = self._has_bytes and "\n" not in "".join(scores)
        self._loose_sign = _build_punctuation_split_pattern(scores)
        self._by_scores = as_unigram or _is_unigram(processor)
        self._merges_of = lru_cache(MAX_REMEMBERED)(self._merge_steps)
        self._can_follow = lru_cache(MAX_REMEMBERED)(self._merges_keep_apart)

    def count(self, text: bytes) -> int:
        """Return the number of tokens in ``text``."""
        batches = self._word_batches(
            self._processor.normalize(text.decode(errors="replace"))
        )
        return sum(sum(map(self.__getitem__, words)) for words in batches)

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        n_tokens = self._viterbi(word) if self._by_scores else self._follow_merges(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens

    def _word_batches(self, normalised: str) -> Iterator[list[str]]:
        """Yield word batches, splitting before runs of space markers and unmergeable punctuation.

        Normalised text contains no literal spaces, so they are safe to use as delimiters.
        """
        if not self._words_are_independent:
            yield [normalised]
            return
        start = 0
        while start < len(normalised):
            end = _WORD_END_PATTERN.search(
                normalised, start + row_functions.PIECE_SIZE
            ).end()
            chunk = (
                normalised[start:end]
                .replace(_SPACE, f" {_SPACE}")
                .replace(f"{_SPACE} ", _SPACE)
            )
            chunk = self._loose_sign.sub(r" \g<0>", chunk)
            yield (
                chunk.replace("\n", " \n ") if self._lines_are_independent else chunk
            ).split(" ")
            start = end

    def _matches(
        self, word: str
    ) -> Iterator[tuple[int, tuple[str, int, float, int, bool]]]:
        """Iterate over matches as ``(end, (piece, length, score, n_tokens, extends_unknown))``.

        Matches are ordered by end position, then from the longest down to the single character.
        """
        if self._alphabet.issuperset(word):
            return self._matcher.iter(word)
        unknown_matches = (
            (end, (character, 1, self._unknown_score, *self._unknown_cost(character)))
            for end, character in enumerate(word)
            if character not in self._alphabet
        )
        return heapq.merge(self._matcher.iter(word), unknown_matches, key=itemgetter(0))

    def _unknown_cost(self, character: str) -> tuple[int, bool]:
        return (len(character.encode()), False) if self._has_bytes else (1, True)

    def _viterbi(self, word: str) -> int:
        """Count the tokens in the highest-scoring segmentation of ``word``.

        Ties go to the path whose last piece starts earliest, as in SentencePiece and tokenizers.
        Scores are accumulated in double precision from the start of the word.
        """
        # For each recent prefix: best score, token count and whether it ends in an unknown run.
        paths = deque([(0.0, 0, False)], self._longest)
        best = _NO_PATH
        for _, (_, length, piece_score, n_added, extends_unknown) in self._matches(
            word
        ):
            score, n_tokens, in_unknown = paths[-length]
            if score + piece_score > best[0]:
                best = (
                    score + piece_score,
                    n_tokens + n_added - (in_unknown and extends_unknown),
                    extends_unknown,
                )
            if length == 1:
                paths.append(best)
                best = _NO_PATH
        return paths[-1][1]

    def _follow_merges(self, word: str) -> int:
        """Count the tokens in the unique segmentation whose adjacent pieces are BPE-compatible."""
        paths = deque([(0, "", False)], self._longest)
        resolved_end = -1
        for end, (piece, length, _, n_added, extends_unknown) in self._matches(word):
            if end > resolved_end:
                n_tokens, prev_piece, in_unknown = paths[-length]
                if length == 1 or self._can_follow(prev_piece, piece):
                    paths.append(
                        (
                            n_tokens + n_added - (in_unknown and extends_unknown),
                            piece,
                            extends_unknown,
                        )
                    )
                    resolved_end = end
        return paths[-1][0]

    def _merges_keep_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE-encoding the concatenation of two pieces returns the same two pieces.

        Merges are applied by highest score, then leftmost first. Each side merges independently
        until a merge across the boundary outranks the next merge on both sides.
        """
        left_steps = self._merges_of(prev_piece)
        right_steps = self._merges_of(piece)
        left_idx = right_idx = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = (
                self._scores.get(last + first, -math.inf) if prev_piece else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return first == piece
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _merge_steps(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the next merge score, first symbol and last symbol at each BPE step of a piece."""
        symbols, steps = list(piece) or [""], []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def _build_punctuation_split_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex matching punctuation that no piece joins to the preceding character.

    Splitting there preserves the token count and lets a word be cached once, regardless of any
    trailing punctuation.
    """
    punctuation = "".join(char for char in string.punctuation if char in pieces)
    preceding_chars = "".join(
        {a for piece in pieces for a, b in pairwise(piece) if b in punctuation}
    )
    return re.compile(
        f"[{re.escape(punctuation)}](?<![ {re.escape(preceding_chars)}].)"
        if punctuation
        else "(?!)"
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Check whether the processor uses a unigram model.

    The processor does not expose its model type, but only unigram models support n-best encoding.
    """
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
