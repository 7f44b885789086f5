"""Shared tokenizer fixtures."""

import os

import pytest
import tokenizers

from macroloom.llm.tokenizer import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_file) -> Tokenizer:
    return Tokenizer(spark, tokenizer_file)


@pytest.fixture(scope="session")
def library(tokenizer_file) -> tokenizers.Tokenizer:
    """Reference tokenizer from ``tokenizers``, which applies the same file's BPE merges in order."""
    return tokenizers.Tokenizer.from_file(tokenizer_file)
