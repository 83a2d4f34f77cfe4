"""Fixtures for the training-data operators."""

import pytest
from tokenizers import Tokenizer

from wardhouse.llm.encoding import resolve_tokenizer_path
from wardhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


class ReferenceTokenizer:
    """Loads a tokenizer file and computes expected token IDs by encoding each text in a single library call."""

    def __init__(self, name):
        self.path = resolve_tokenizer_path(name)
        self.library = Tokenizer.from_file(self.path)

    def ids(self, text):
        return self.library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_tokenizer():
    return ReferenceTokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return ReferenceTokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """The path to a corpus of 1,000 documents."""
    return str(data_root / "sf0.01")
