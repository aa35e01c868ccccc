import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from monthfold.llm.bpe import BytePairCodec


@pytest.fixture(scope="session")
def tokenizers():
    """Map each tokenizer file name to our codec and the Hugging Face reference tokenizer."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return {
        name: (BytePairCodec.load(name), Tokenizer.from_file(str(tokenizer_dir / name)))
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    }
