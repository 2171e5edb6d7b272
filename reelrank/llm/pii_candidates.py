"""Regex-based generation of candidate PII spans, and feature extraction for each candidate.

Patterns use possessive quantifiers and match only from the start of a run. This keeps Java's regex
matching linear and avoids stack overflows on very long runs of digits or letters.
"""

from typing import NamedTuple

from reelrank.llm.array_sql import let, prefix_scan_sql

# Context keywords that typically precede a value of each PII kind.
CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|address|host|client|login",
    "card": "card|visa|amex|credit|karte|carte|tarjeta",
    "phone": r"phone|\btel|tél|call|mobile|fax|handy|móvil",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "passw|pwd|secret|token|key|auth|credential",
}
PII_KINDS = tuple(CONTEXT_PATTERNS)
# Context keywords that typically precede a non-PII number or identifier.
_NON_PII_CONTEXT_PATTERN = r"\b(order|invoice|serial|tracking|ref|isbn|sku|version|build|commit|sha[0-9]*|md5|checksum)\b"
CONTEXT_CHARS = 24

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
# A digit's position in these lookup strings is its Luhn term: itself, or its double's digit sum.
_LUHN_TERM_SQL = "instr(if(i % 2 = 1, '123456789', '516273849'), substr(digits, -i, 1))"
_PASSES_LUHN_SQL = let(
    f"""length(digits) BETWEEN 13 AND 19
        AND aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum + {_LUHN_TERM_SQL}) % 10 = 0""",
    digits=_DIGITS_SQL,
)
_VALID_OCTETS_SQL = "value NOT RLIKE '[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]'"
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``hint`` is a cheap prefilter regex that matches every text ``pattern`` does. ``is_certain`` is
    a SQL predicate on the matched ``value``; matches that satisfy it bypass the model.
    """

    kind: str
    hint: str
    pattern: str
    is_certain: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        "true",
    ),
    CandidateGenerator(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _VALID_OCTETS_SQL
    ),
    CandidateGenerator("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _PASSES_LUHN_SQL),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "email",
        r"t[\])]| dot ",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)"
    ),
    CandidateGenerator("card", "[0-9]{13}", "(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    CandidateGenerator(
        "phone", "[0-9]", r"(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,}+"
    ),
    CandidateGenerator(
        "ssn", "[0-9]{4}", "(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "[0-9]", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", "[=:]", r"(?<=[=:][ \x22\x27]{0,2})[\w+/-][\w+/!#$%&*@-]{6,}[\w+/-]"
    ),
)


def _count_chars_sql(char_class: str) -> str:
    return f"length(regexp_replace(c.value, '[^{char_class}]', ''))"


_CONTEXT_MATCH_SQL = " ".join(
    f"WHEN '{kind}' THEN c.before RLIKE r'{pattern}'"
    for kind, pattern in CONTEXT_PATTERNS.items()
)

# SQL expressions over a candidate ``c``: format features first, then context features.
FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(c.value)",
    "digits": _count_chars_sql("0-9"),
    "letters": _count_chars_sql("A-Za-z"),
    "spaces": _count_chars_sql(" "),
    "dashes": _count_chars_sql("-"),
    "dots": _count_chars_sql("."),
    "colons": _count_chars_sql(":"),
    "has_brackets": r"c.value RLIKE r'[(\[]'",
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "starts_with_zero": "startswith(c.value, '0')",
    "continues_left": r"c.before RLIKE r'(\w|[0-9a-f][.,:/-]|[+(]|\) )\z'",
    "continues_right": r"c.after RLIKE r'\A[.,:/-]?\w'",
    "has_cue": f"CASE c.kind {_CONTEXT_MATCH_SQL} END",
    "has_impersonal_cue": f"c.before RLIKE r'{_NON_PII_CONTEXT_PATTERN}'",
}


def raw_matches_sql(text: str) -> str:
    """Build SQL for the array of all generators' matches in ``text``, with their context."""
    return f"concat({', '.join(_matches_sql(generator, text) for generator in CANDIDATE_GENERATORS)})"


def candidates_sql(raw_matches: str) -> str:
    """Build SQL for each match's ``kind``, ``start``, ``end``, ``certain`` and ``features``."""
    features = ", ".join(f"double({feature})" for feature in FEATURES.values())
    return f"""transform({raw_matches}, c -> named_struct(
        'kind', c.kind, 'start', c.start, 'end', c.end, 'certain', c.certain,
        'features', array({features})))"""


def _matches_sql(generator: CandidateGenerator, text: str) -> str:
    """Build SQL for one generator's matches, deriving offsets from match and gap lengths."""
    match_structs = let(
        f"""transform(found, (value, m) -> named_struct(
            'kind', '{generator.kind}', 'start', ends[m + 1] - length(value), 'end', ends[m + 1],
            'certain', {generator.is_certain}, 'value', value,
            'before', lower(substr(concat_ws('', get(found, m - 1), gaps[m]), -{CONTEXT_CHARS})),
            'after', substr(concat_ws('', gaps[m + 1], get(found, m + 1)), 1, 2)))""",
        gaps=f"split({text}, r'{generator.pattern}')",
        ends=prefix_scan_sql(
            "transform(found, (value, m) -> length(gaps[m]) + length(value))", "{} + {}"
        ),
    )
    matches = let(
        f"if(size(found) > 0, {match_structs}, array())",
        found=f"regexp_extract_all({text}, r'{generator.pattern}', 0)",
    )
    return f"if({text} RLIKE r'{generator.hint}', {matches}, array())"
