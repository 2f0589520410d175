import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def piece_model(tokenizers):
    return f"{tokenizers}/piece_bpe_32k.model"
