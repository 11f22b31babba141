"""Production settings for data mixing and packing, shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from millrace.errors import JobError
from millrace.llm.curriculum import (
    DECREASING_SCHEDULE,
    INCREASING_SCHEDULE,
    CONSTANT_SCHEDULE,
    build_cyclic_curriculum,
    schedule_documents,
)
from millrace.llm.tokens import tokenize_into_pieces

# High-weight sources are concentrated early in training and low-weight sources late.
SOURCE_CYCLE = (
    (3, DECREASING_SCHEDULE),
    (1, INCREASING_SCHEDULE),
    (2, CONSTANT_SCHEDULE),
)
WORD_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096


def apply_curriculum(docs: DataFrame) -> DataFrame:
    """Add each document's positions in the production curriculum."""
    return schedule_documents(
        docs, build_cyclic_curriculum(docs, SOURCE_CYCLE), WORD_BUDGET, MAX_EPOCHS
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_folder` defaults to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return tokenize_into_pieces(
        docs, os.path.join(folder, TOKENIZER_FILE), EOD_TOKEN_ID, SEQUENCE_TOKENS
    )
