"""Test document builders. All texts are synthetic, and unusual values are deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pra", "sto", "tir", "vel", "zan", "é", "ök")

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"row text_hash _salt kept Score n_words spans label path host rule replacements fingerprint position".split(),
    "odd.`name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "\x00 \x1f \x85\xa0",
    "İ ẞ Σ 🛒 e\u0301\ufeff",
    "a\n\n \na\r\na\n \na",
]


def words(seed: int, n: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate ``n`` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def prose(seed: int, n_words: int = 80, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random text with punctuation and line breaks."""
    separators = random.Random(-seed).choices(
        [" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words
    )
    return "".join(
        word + separator
        for word, separator in zip(words(seed, n_words, syllables), separators)
    )


def junk(seed: int, n_words: int = 80) -> str:
    """Generate symbol-heavy text that still passes the base quality rules."""
    return ("$$$ ", " | ", "### ")[seed % 3].join(words(seed, n_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS`` with the literal value 'mine'."""
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, with null metadata and ``CLASHING_COLUMNS`` added."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    schema_ddl = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(create_df(spark, schema_ddl, rows).coalesce(3))


def edge_case_rows(long_words: int = 200_000) -> list[tuple[int | None, str | None]]:
    """Return ``EDGE_CASE_TEXTS``, a very long text and a duplicate row, all with negative IDs, plus a null-ID row."""
    texts = [*EDGE_CASE_TEXTS, prose(-1, long_words), prose(-2)]
    rows = [(-index, text) for index, text in enumerate(texts, 1)]
    return [*rows, rows[-1], (None, prose(-3))]
