"""Small documents tables made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, shard string"

# Odd texts: null, empty, white space of all kinds, characters outside the BMP, long runs, special strings,
# capitals with marks that only their small letters have a composed form for.
ODD_TEXTS = [
    None, "", " ", "\n", "  \n\t x  y  z　w", "it's we're  I'll 'tis ''s 12 345.6,7", "a" * 700,
    "<|endoftext|>", "one<|endoftext|> two <|endoftext|><|startoftext|>", "naïve café \U0001f600\U0001f600 日本語 テスト", "x\x1cy \x1d z\x85q",
    "ΣΑΣ İstanbul ǅ été", "word " * 3000, "tab\tand\r\nbreak \n next", "!?!... --- ___ ((()))", "end ",
    "H\u0331 J\u030c T\u0308 W\u030a Y\u030a", "J\u0323\u030cX aH\u0331b",
]


def documents(spark, texts, first=0, step=1):
    """Rows with these texts, extra columns that clash with names the operators use, and nulls in every other column."""
    rows = [(first + i * step, t, None if i % 3 else "en", None if i % 2 else "s", None, "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
