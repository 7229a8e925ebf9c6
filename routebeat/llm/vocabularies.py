"""Locate the vocabulary files of public tokenizers, which are not bundled with this package."""

from __future__ import annotations

import os

# The GPT-2 vocabulary in `tokenizers` format, and a multilingual vocabulary as tiktoken BPE ranks.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(folder, filename)
