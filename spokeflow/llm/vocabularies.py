"""Tokenizer file path resolution and the storage format for token ids."""

import os
from pathlib import Path

import numpy as np

# Token id columns are binary, packed as little-endian uint32 to match how training loaders memory-map them.
ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(file_name: str, folder: str | None = None) -> Path:
    """Return a tokenizer file's path in `folder` (default: $TOKENIZER_DIR). Only the submitting machine needs it."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder) / file_name
