from __future__ import annotations

import os

import pytest

from tickloom.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
