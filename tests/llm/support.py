"""Small test corpora. All words, texts and sources are synthetic."""

import random
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "ids",
    "line",
    "document",
    "group",
    "vector",
    "node",
    "rank",
    "length",
    "row",
    "count",
)


def make_vocabulary(seed, letters=string.ascii_lowercase, size=400):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


WORDS = make_vocabulary(0)


def random_text(rng, word_count, words=WORDS):
    return " ".join(rng.choices(words, k=word_count))


LONG_TEXT = random_text(random.Random(1), 250_000)
# Intentional edge cases: null, blank, Unicode, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  two  Words  joined \n\n",
    "1234 #*$%&|<> ...",
    "\x00 café, İstanbul 中文 \U0001f3e0́ it's ▁x <|endoftext|> <s>",
    "a" * 5000,
]
# Includes duplicate rows, null IDs, duplicate IDs and an all-null row.
EDGE_CASE_ROWS = [
    *[
        (9000 + i, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ],
    *[(9100, random_text(random.Random(2), 40), "xx", "twice")] * 2,
    (9100, random_text(random.Random(3), 40), "xx", "twice"),
    (None, random_text(random.Random(4), 40), "xx", None),
    (None, None, None, None),
]


def make_documents_df(spark, rows):
    """Build a DataFrame of (doc_id, text, lang, source) plus `CONFLICTING_COLUMNS`. Rows may omit lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_extra_columns_preserved(rows, *overwritten_cols):
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_cols
    )
