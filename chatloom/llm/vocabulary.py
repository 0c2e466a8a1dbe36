"""Load the byte-level vocabularies of public tokenizers."""

import base64
import os
from pathlib import Path


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> list[bytes]:
    """Load tokens from a rank file with one Base64-encoded token and its rank per line.

    The returned list is indexed by rank. The file is read only on the driver.
    """
    entries = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(tokens_by_rank) != list(range(len(entries))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
        raise ValueError(f"{path} lacks a piece for some single byte")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
