"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row host words hits line number index block text_id label start end piece length offset "
    "ids rank tie value count kept n_words spans shard slot size part entry chat token page"
).split()


def random_text(seed, n_words: int) -> str:
    """Generate `n_words` words of random letters, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split `text` into the lowercase words used for duplicate detection."""
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate ids and rows."""
    return [
        (1, random_text(1, 70), "a"),
        (1, random_text(1, 70), "a"),
        (1, random_text(2, 60), "b"),
        (2, None, "a"),
        (3, "", None),
        (4, " \n\t\r\n", "a"),
        (None, random_text(3, 55), "a"),
        (None, None, None),
        (
            -5,
            "Été 😀 漢字\u00a0 İi ΣΑΣ, e\u0301. It's <|endoftext|>  x\x00y\n\nEnd.\n",
            "b",
        ),
        (2**62, random_text(4, 30_000), "b"),
    ]


def documents(spark, rows) -> DataFrame:
    """Build a three-partition DataFrame of documents with extra columns to test name conflicts."""
    return with_conflicting_columns(
        make_dataframe(spark, rows, DOCS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value 'extra' for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect `df`, or only the given columns, as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
