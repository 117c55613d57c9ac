import os

import pytest

from reelkit.llm.token_alignment import load_tokenizers


@pytest.fixture(scope="session")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return load_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
