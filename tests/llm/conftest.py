import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    """Folder of the public tokenizer files."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder
