"""Reference tokenizer fixture for verifying encodings."""

import os

import pytest
from tokenizers import Tokenizer

from sessionflow.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
