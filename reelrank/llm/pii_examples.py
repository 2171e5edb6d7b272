"""Synthetic labelled examples for training the PII detector on an unannotated corpus.

Random values in PII formats, and hard negatives that resemble them, are inserted into excerpts of
the corpus. All values are synthetic.
"""

import json
import string
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

# Format placeholders: digit, lowercase letter, uppercase letter, hex digit and alphanumeric.
_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_AMBIGUOUS_NUMBER_FORMATS = ("#" * 10, "###-####", "0###/######", "### ## ####")
_TOKEN_FORMATS = (
    "%#" * 5,
    "%#" * 9,
    "%" * 32,
    "%" * 40,
    "*" * 23 + "#",
    "^??????##!?",
    "??_#" + "*" * 30,
)
_NUMERIC_FORMATS = (
    *(
        "##",
        "####",
        "######",
        "#" * 8,
        "1" + "#" * 12,
        "###.##",
        "# ### ###",
        "#." + "#" * 16,
    ),
    *(
        "20##-##-##",
        "##.##.20##",
        "##/##/20##",
        "##:##:##",
        "20##-##-## ##:##",
        "19##-20##",
    ),
    *(
        "978-#-###-#####-#",
        "## ## ## ## ## ## ## ##",
        "##.#.#####.###",
        "#" * 24,
        "%%%::%%%::%%",
    ),
    *(
        "%" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "?" + "#" * 16 + "?",
        "^^## ^^^^ ^^^^",
    ),
    *(
        " ".join(["#" * width] * count)
        for width, count in ((4, 7), (12, 3), (21, 2), (36, 1))
    ),
)

# Each template is (PII kind or None for a hard negative, context prefixes, value formats).
TEMPLATES = (
    (
        "email",
        ("", "mail ", "contact: "),
        (
            "????? [at] ?????? [dot] com",
            "????.???(at)?????.org",
            "?????## at ????? dot net",
        ),
    ),
    ("email", ("", "mail: "), ("??????.##@?????.com",)),
    (
        "ip",
        ("", "host ", "IP address: "),
        (
            ":".join(["%%%%"] * 8),
            "2001:%%%::%%%%:%%%",
            "fe80::%%%%:%%%:%%%%:%%",
            "1##.##.#.##",
        ),
    ),
    ("card", ("", "with ", "is ", "card ", "Visa: "), _CARD_FORMATS),
    (
        "phone",
        ("", "on ", "call ", "Tel. ", "phone: "),
        (*_PHONE_FORMATS, "+# (###) ###-####"),
    ),
    ("phone", ("call ", "Tel. ", "phone: "), _AMBIGUOUS_NUMBER_FORMATS),
    ("ssn", ("", "is ", "SSN ", "social security no. "), ("###-##-####",)),
    ("ssn", ("SSN: ", "social security no. "), ("### ## ####",)),
    (
        "iban",
        ("", "to ", "IBAN: "),
        ("^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14),
    ),
    ("secret", ("password=", 'token = "', "api_key: ", "SECRET='"), _TOKEN_FORMATS),
    (None, ("", "in ", "total: "), (*_NUMERIC_FORMATS, *_AMBIGUOUS_NUMBER_FORMATS)),
    (None, ("call ", "card "), ("##", "####", "20##-##-##", "##:##:##", "###.##")),
    (
        None,
        ("order ", "invoice no. ", "serial: "),
        (*_CARD_FORMATS, *_PHONE_FORMATS, "###-##-####"),
    ),
    (None, ("commit: ", "sha256=", 'name = "', "see: "), _TOKEN_FORMATS),
    (
        None,
        ("password: ", "key: ", "note: "),
        ("????????", "^?????????", "????_??????"),
    ),
    (None, ("(hosted at) ", "the dot "), ("???? at ???????.com",)),
)

_EXCERPT_CHARS = 40


def generate_synthetic_examples(
    sample: DataFrame, n_examples: int, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ground-truth ``spans`` from a bounded sample.

    Digits, ``@``, ``=`` and ``:`` in the excerpts are replaced with spaces, so the inserted value
    is the only possible PII. If the sample is empty, values are generated without an excerpt.
    """
    spark = sample.sparkSession
    template_rows = [
        {"kind": kind, "lead": context, "format": value_format}
        for kind, contexts, formats in TEMPLATES
        for context, value_format in product(contexts, formats)
    ]
    template_schema = "array<struct<kind: string, lead: string, format: string>>"
    templates = from_json(lit(json.dumps(template_rows)), template_schema)
    n_buckets = max(1, sample.count() // 2)
    start = pmod(
        xxhash64("text"), greatest(length("text") - 2 * _EXCERPT_CHARS, lit(1))
    )
    excerpt = substring("text", start.cast("int") + 1, 2 * _EXCERPT_CHARS)
    excerpts = sample.groupBy(pmod(xxhash64("text"), n_buckets).alias("slot")).agg(
        F.min(regexp_replace(excerpt, "[0-9@=:]", " ")).alias("excerpt")
    )

    prefix = concat_ws(" ", substring("excerpt", 1, _EXCERPT_CHARS), "lead")
    delimiter = _pick_char(lit('  .,\n"'), xxhash64("id", lit(seed)))
    suffix = concat_ws(
        " ", delimiter, substring("excerpt", _EXCERPT_CHARS + 1, _EXCERPT_CHARS)
    )
    end = length(prefix) + length("format")
    span = struct("kind", length(prefix).alias("start"), end.alias("end"))
    return (
        spark.range(n_examples)
        .withColumn(
            "template", get(templates, (col("id") % len(template_rows)).cast("int"))
        )
        .select("id", "template.*", (col("id") % n_buckets).alias("slot"))
        .join(broadcast(excerpts), "slot", "left")
        .select(
            concat(prefix, _random_value(seed), suffix).alias("text"),
            array_compact(array(when(isnotnull("kind"), span))).alias("spans"),
        )
    )


def _random_value(seed: int) -> Column:
    alphabets = create_map(
        *(lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        return coalesce(
            _pick_char(alphabets[char], xxhash64("id", index, lit(seed))), char
        )

    return array_join(transform(split("format", ""), fill_placeholder), "")


def _pick_char(alphabet: Column, hash_value: Column) -> Column:
    return substring(alphabet, pmod(hash_value, length(alphabet)).cast("int") + 1, 1)
