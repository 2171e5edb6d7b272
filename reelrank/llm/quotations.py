"""Parse messages into body text and nested quotations, and hash their passages."""

import re
import unicodedata
from collections import defaultdict
from itertools import groupby

from xxhash import xxh3_64_intdigest

# Shorter sentences, such as greetings, are too generic to identify a source message.
MIN_SENTENCE_CHARS = 20

PARSED_TYPE = "struct<body: string, passages: array<struct<depth: int, passage: bigint, vote: bigint>>>"
# Vote weight of a quote level's full text. Its sentences share the same weight between them.
VOTE_SCALE = 1_000_000

_QUOTE_PREFIX_PATTERN = re.compile(r" {0,3}> ?")
# Matches the end of an email attribution line ("... wrote:") in four languages.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(wrote|writes|schrieb\b.{0,100}|a écrit|escribió) ?:$"
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) ")


def parse_message(text: bytes) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted message body and the depth, hash and vote weight of each passage.

    Depth 0 is the message body. Each quote level produces three kinds of passage: its sentences,
    which match trimmed quotations to their source; its full text; and its full text combined with
    the next level. The last distinguishes identical messages by what they quote, so it has the
    highest weight.
    """
    lines_by_depth = group_lines_by_quote_depth(text.decode(errors="replace"))
    paragraphs = {
        depth: _normalised_paragraphs(lines) for depth, lines in lines_by_depth.items()
    }
    text_by_depth = {
        depth: " ".join(parts) for depth, parts in paragraphs.items() if parts
    }
    votes = defaultdict(int)
    for depth, level_text in text_by_depth.items():
        votes[depth, f"{level_text}\n{text_by_depth.get(depth + 1, '')}"] += (
            3 * VOTE_SCALE
        )
        votes[depth, f"\n{level_text}"] += VOTE_SCALE
        for paragraph in paragraphs[depth]:
            for sentence in _SENTENCE_END_PATTERN.split(paragraph):
                if len(sentence) >= MIN_SENTENCE_CHARS:
                    votes[depth, sentence] += (
                        VOTE_SCALE * len(sentence) // len(level_text)
                    )
    passages = [
        (depth, xxh3_64_intdigest(passage.encode()) - 2**63, vote)
        for (depth, passage), vote in votes.items()
    ]
    return "\n".join(lines_by_depth.get(0, [])).strip(), passages


def group_lines_by_quote_depth(text: str) -> dict[int, list[str]]:
    """Group lines by ``>`` quote depth, stripping quote prefixes and attribution lines.

    Blocks at the same depth are separated by an empty line. Inside a code fence, additional ``>``
    characters are treated as literal text.
    """
    blocks, fence_depth = [], None
    for line in re.split(r"\r?\n", text):
        depth = start = 0
        while depth != fence_depth and (
            prefix_match := _QUOTE_PREFIX_PATTERN.match(line, start)
        ):
            depth, start = depth + 1, prefix_match.end()
        is_fenced = depth == fence_depth
        fence_depth = depth if is_fenced != line.startswith("```", start) else None
        if not blocks or blocks[-1][0] != depth:
            blocks.append((depth, []))
        blocks[-1][1].append(line[start:])

    lines_by_depth = defaultdict(list)
    for (depth, lines), (next_depth, _) in zip(blocks, [*blocks[1:], (0, [])]):
        lines = "\n".join(lines).lstrip("\n").rstrip().split("\n")
        if next_depth > depth and _ATTRIBUTION_PATTERN.search(lines[-1]):
            lines = "\n".join(lines[:-1]).rstrip().split("\n")
        if any(lines):
            lines_by_depth[depth] += ["", *lines] if lines_by_depth[depth] else lines
    return dict(lines_by_depth)


def _normalised_paragraphs(lines: list[str]) -> list[str]:
    """Join lines into paragraphs, normalising whitespace, case and Unicode composition."""
    tokenized_lines = (
        unicodedata.normalize("NFKC", line).casefold().split() for line in lines
    )
    return [
        " ".join(word for words in paragraph for word in words)
        for has_words, paragraph in groupby(tokenized_lines, bool)
        if has_words
    ]
