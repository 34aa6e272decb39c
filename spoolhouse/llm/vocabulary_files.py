"""Locating and reading tokenizer files."""

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver. Executors receive the compiled tables with their tasks.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
