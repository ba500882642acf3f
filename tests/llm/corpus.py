"""Synthetic documents and helpers for the corpus tests."""

import random

from lapsewatch.frames import create_local_dataframe

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE\ttwo",
    "É é\u00a0nbsp \u2003 wide\u3000space  \u0085 x",
    "nul\x00byte \x01 x\x02 \x7f",
    "日本語のテキストには空白がない。" * 30,
    "😀 emoji 👩‍👩‍👧 and ﬁ ligature",
    "<s> </s> <unk> <0x41>  <|endoftext|> a <|endoftext|>b ▁ ▁▁x",
    "it's  they're\n\n we'll   go \r\n" + " " * 70 + "far ",
    "a" * 5000,
    "again " * 3000,
]

# Intermediate column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "id group count version found computed rest row digest key earlier a.b".split()
)


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed) -> str:
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_colliding_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def colliding_columns_preserved(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_sorted_by_id(df) -> list:
    return df.orderBy("doc_id").collect()
