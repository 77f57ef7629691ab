"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from provendor.llm.queries import WORD_TOKENIZER_FILE
from provendor.llm.tables import resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return resolve_vocabulary_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
