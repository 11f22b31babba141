"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.llm.tables import DOCUMENTS_SCHEMA
from tests.support import make_df

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro ta te ti to".split()
FUNCTION_WORDS = "a an of to in".split()

# Names of the operators' internal and output columns, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = """boxed_key key digest size shard slot range place found group band draw amount before score spans
    target positions position removed keep_id document id strength kept rank length Offset odd.name""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: object, num_words: int = 80, line_words: int = 12) -> str:
    """Generate synthetic sentences, one per line. Texts from different seeds have almost no phrase overlap."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, num_words, line_words)
    )


def junk(seed: int, num_words: int = 80) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(f"junk {seed}", num_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(f"{word} {word}" for word in words),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    " two\twords\n",
    "no break em\x1cfile\x85next \x00 nul",
    "İstanbul ΟΔΟΣ é ́ﬁn 漢字 😀😀 <|endoftext|> it's",
    "12 + 34 = 46 #*$%&|<>",
    "a\r\nb\r\na\r\nb\r\na\r\nb\n\n\n",
    "x" * 5_000,
    generate_prose("long", 60_000, line_words=3),
]


def make_edge_case_rows() -> list[tuple]:
    """Build document rows with edge-case texts, nulls in every column, extreme and duplicate ids, and duplicate rows."""
    rows = [
        (1_000 + i, text, "xx", f"s{i % 3}", 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return rows + [
        (None, generate_prose("unnamed"), "xx", "s0", 0),
        (None, None, None, None, None),
        (-(2**63), generate_prose("lowest"), None, None, 0),
        (2**63 - 1, generate_prose("highest"), "xx", "", None),
        (2_000, generate_prose("shared 1"), "xx", "s1", 0),
        (2_000, generate_prose("shared 2"), "xx", "s1", 0),
        *[(3_000, generate_prose("repeated"), "xx", "s2", 0)] * 3,
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a `documents` DataFrame from full rows, spread over three partitions."""
    return make_df(spark, rows, **DOCUMENTS_SCHEMA).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Create documents from the given texts, with sequential ids starting at 0."""
    return documents(
        spark,
        [
            (doc_id, text, "xx", "s0", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(documents(spark, make_edge_case_rows()))


def assert_passes_columns_through(result: DataFrame, *replaced: str) -> None:
    """Assert that column names are unique and colliding columns are unchanged, except those the operator replaces."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    passthrough_columns = [
        f"`{name}`" for name in COLLIDING_COLUMN_NAMES if name not in replaced
    ]
    assert set(result.select(*passthrough_columns).first()) == {"mine"}


def labels(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", quality="int")
