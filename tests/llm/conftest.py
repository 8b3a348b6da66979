"""Shared tokenizer and seeded random number generator fixtures for the corpus tests."""

import random

import pytest

from scorebook.llm.encoding import resolve_tokenizer_path
from scorebook.llm.jobs import STORE_TOKENIZER, TRAINING_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(STORE_TOKENIZER)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)
