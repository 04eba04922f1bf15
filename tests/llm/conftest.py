from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.tokenization import load_tokenizer
from tillbook.operators import joins


@pytest.fixture
def large_tables(spark, monkeypatch) -> Iterator[None]:
    """Disable size-based broadcast joins, as if every table that scales with the corpus exceeded the threshold."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return load_tokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return load_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=["word_tokenizer", "byte_tokenizer"])
def tokenizer(request) -> Tokenizer:
    return request.getfixturevalue(request.param)
