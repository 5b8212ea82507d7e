"""Tokenizer files, read where the job starts and sent to its tasks."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in folder, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
