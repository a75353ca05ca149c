"""Load public byte-level vocabularies, stored as one base64 token and its rank per line."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from gravamen.errors import BadSettings

# The vocabulary is shipped to every task, so its size is capped.
MAX_TOKENS = 2**20


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise BadSettings(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file into a mapping from token bytes to rank.

    All 256 single bytes must be tokens so that any text can be encoded.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise BadSettings(f"{path} lacks tokens for some single bytes")
    if not all(0 <= rank < MAX_TOKENS for rank in ranks.values()):
        raise BadSettings(f"{path} has ranks outside 0 to {MAX_TOKENS - 1}")
    return ranks
