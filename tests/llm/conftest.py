"""Shared Spark session and tokenizer fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest
import sentencepiece
import tokenizers

from packhouse.llm.jobs import PACKING_TOKENIZER, PIECE_MODEL
from packhouse.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """Return a session without partition coalescing, so tiny tables are split like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )


@pytest.fixture(scope="session")
def byte_library():
    return tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
