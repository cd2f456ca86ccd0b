"""Small test corpora. All text here, including the malformed samples, is synthetic."""

import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    block matches statistics row shard bucket group id root leader payload digest signature words ids prior votes
    item rule weight count seed planned_source counts _right_source _right_doc_id meta.url trains word n part
    facts failed text_hash rejected_id draw distances
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\twords \n",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "ÄÖÜ İstanbul ſ K 日本語のテキスト 😀👩‍👩‍👧 e\u0301 \U00010940\u088f",
    "it's  they'll\n\n\n'tis 12345 3.14 <|endoftext|> a <s> ▁ b   ",
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng = np.random.default_rng(seed)
    syllable_list = syllables.split()
    syllable_ids = rng.integers(len(syllable_list), size=(n_words, 4))
    lengths = rng.integers(1, 5, n_words)
    separators = rng.choice(
        [" ", ", ", ". ", ".\n"], n_words, p=[0.85, 0.05, 0.07, 0.03]
    )
    return "".join(
        "".join(syllable_list[k] for k in ids[:n]) + sep
        for ids, n, sep in zip(syllable_ids, lengths, separators)
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )
