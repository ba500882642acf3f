"""Generate labelled data when none is available by inserting synthetic PII and hard negatives into real sentences."""

import random
import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from lapsewatch.llm.batches import map_slices
from lapsewatch.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
    PREFILTER_PATTERN,
    Span,
    iban_remainder,
)

PII_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

# Each template placeholder expands to one random character from its alphabet; % expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "&": string.hexdigits[:16],
    "~": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Values identifiable as PII by format alone.
_UNAMBIGUOUS_TEMPLATES = {
    "email": ["%.% [at] % [dot] com", "%(at)%.org", "%## [AT] %.net", "% @ %.com"],
    "ip": [":".join(["&&&&"] * 8), "2001:db8::&&&&:&&&", "fe80::&&&&:&&:&&&&:&&&&"],
    "card": [
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "0##/#######",
    ],
    "iban": [
        "DE00" + " ####" * 4 + " ##",
        "GB00^^^^" + "#" * 14,
        "FR00" + " ####" * 5 + " ###",
        "ES00" + "#" * 20,
    ],
    "national_id": ["###-##-####"],
    "secret": [
        prefix + ("~" * 16 if prefix.isupper() else "*" * 36) for prefix in KEY_PREFIXES
    ],
}

# Values that count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ["#" * 10, "### ####", "### ### ###"],
    "national_id": ["#" * 9, "### ## ####"],
    "secret": [
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "*" * 12,
        "*" * 24,
        "*" * 43 + "=",
        "%%####!",
    ],
}

_NEGATIVE_TEMPLATES = [
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/19##",
        "19##-20##",
        "1#:3#:0#",
        "20##-0#-2# 1#:0#:4#",
    ),
    *(
        "978-#-###-#####-#",
        "978" + "#" * 10,
        "#.##.####.###",
        "### ### ###",
        "#.###.###",
        "######.##",
    ),
    *(
        "#" * 7,
        "#" * 9,
        "#" * 10,
        "#" * 12,
        "#" * 13,
        "# # ## # ## # #",
        "^^##" + "~" * 12,
        "^^^-####-######-^^",
    ),
    *("&" * 32, "&" * 40, "&" * 64, "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&", "^" * 22),
    *("%%%", "%_%_%_#", "https://%.org/%/####", "%/%/%-##"),
]

_SENTENCE_WORDS = 12


def generate_synthetic_examples(
    docs: DataFrame, max_documents: int = 2000, examples: int = 12_000, seed: int = 42
) -> DataFrame:
    """Generate about ``examples`` rows of ``text`` and ``spans`` from up to ``max_documents`` hash-sampled documents.

    Each example is a short excerpt with one random value inserted. Half of the values are negatives and get no
    span. Words that could be real PII are filtered out of the excerpts, so no PII is left unlabelled.
    """
    sampled_ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text")
    sampled_docs = texts.join(
        broadcast(sampled_ids.toDF("chosen")), col("doc_id").eqNullSafe(col("chosen"))
    )
    sources = (
        sampled_docs.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select("text", "doc_id")
    )
    examples_per_doc = -(-examples // max(sampled_ids.count(), 1))
    return map_slices(
        sources,
        partial(_generate_slice, examples_per_doc, seed),
        f"text string, spans {PII_SPANS_TYPE}",
    )


def _generate_slice(
    examples_per_doc: int, seed: int, text: pa.Array, doc_id: pa.Array
) -> list[list]:
    examples = []
    for source, source_id in zip(text.to_pylist(), doc_id.to_pylist()):
        words = [
            word
            for word in (source or "").split()
            if len(word) < 20 and not re.search(PREFILTER_PATTERN, word)
        ]
        rng = random.Random(f"{seed}/{source_id}")
        examples += [_generate_example(words, rng) for _ in range(examples_per_doc)]
    return [[sentence for sentence, _ in examples], [spans for _, spans in examples]]


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    templates = rng.choices(
        [
            {"harmless": _NEGATIVE_TEMPLATES},
            _UNAMBIGUOUS_TEMPLATES,
            _CONTEXT_DEPENDENT_TEMPLATES,
        ],
        [5, 3.5, 1.5],
    )[0]
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    prefix = suffix = ""
    if templates is _CONTEXT_DEPENDENT_TEMPLATES or rng.random() < 0.5:
        separator, suffix = rng.choice(
            [
                (" ", ""),
                (": ", ""),
                (" is ", ""),
                ("=", ""),
                (' = "', '"'),
                (": '", "'"),
            ]
        )
        prefix = (
            rng.choice(
                CONTEXT_KEYWORDS[kind]
                + (tuple(words[:8]) if kind == "harmless" else ())
            )
            + separator
        )

    position = rng.randint(0, len(words))
    before = " ".join(
        [*words[max(0, position - _SENTENCE_WORDS // 2) : position], prefix]
    )
    after = " ".join(
        [
            suffix + rng.choice(["", "", ",", "."]),
            *words[position : position + _SENTENCE_WORDS // 2],
        ]
    )
    return before + value + after, (
        []
        if kind == "harmless"
        else [Span(kind, len(before), len(before) + len(value))]
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bcdfghlmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return "".join(
        generate_word() if char == "%" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )
