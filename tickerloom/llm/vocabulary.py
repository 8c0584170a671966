"""Load public tokenizer vocabularies. They are used as is, without training."""

from __future__ import annotations

import base64
import os
from pathlib import Path


def read_ranks(path: str | None, default_name: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file into a mapping from token bytes to token id.

    If no ``path`` is given, read ``default_name`` from the ``TOKENIZER_DIR`` directory. Executors
    do not need the file. It must contain all 256 single-byte tokens so any text can be tokenized.
    """
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    lines = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if sum(len(token) == 1 for token in ranks) != 256:
        raise ValueError(f"{vocab_path} is not a byte-level vocabulary")
    return ranks
