"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors receive it by broadcast."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
