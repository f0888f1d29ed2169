"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """identity row data start home block node label score size draw place tie copies epoch
    votes kept quality removed_spans kept_text words hash queue weight target _range_no
    a.b""".split()

_STEMS = "river stone cloud field maple harbor window garden copper lantern valley thread".split()
_STOP_WORDS = "the of and to in is that".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words that the quality rules treat as natural text."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        word = rng.choice(_STEMS)[: rng.randint(2, 4)]
        word += rng.choice(_STEMS)[-rng.randint(2, 4) :]
        separator = ".\n" if position % 48 == 0 else ". " if position % 12 == 0 else " "
        words.append(
            (rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word) + separator
        )
    return "".join(words).rstrip(". \n") + "."


# Covers nulls in every column, empty and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (1, generate_prose(1, 120), "en", "a", 700),
    (1, generate_prose(1, 120), "en", "a", 700),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (4, " \t\n\x0b\x0c\r", "de", "b", -6),
    (5, generate_prose(5, 50_000), "en", None, 300_000),
    (6, generate_prose(1, 120), None, "b", None),
    (7, generate_prose(7, 80), "en", "b", 480),
    (7, generate_prose(8, 80), "en", "b", 480),
    (8, "Ünï cödé 😀 İK\x00 <|endoftext|> 語", "fr", "é", 30),
    (-(2**63), "x" * 3000, "de", "a", 3000),
    (None, generate_prose(9, 90), "en", "a", 540),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, *enumerate(texts)).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of :data:`EDGE_CASE_ROWS` with extra columns to expose name collisions."""
    return create_df(spark, DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the document schema."""
    return create_df(spark, DOCUMENT_SCHEMA)


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.collect()}
