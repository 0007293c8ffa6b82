"""Load the vocabulary files of public tokenizers. Files are read once, on the driver."""

import base64
import os
from pathlib import Path


def get_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a file in the tokenizer directory, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(directory, filename)


def read_ranked_pieces(path: str | Path) -> list[bytes]:
    """Read the non-empty tokens of a rank file in rank order. Each line holds a base64-encoded token and its rank."""
    rows = [line.split() for line in Path(path).read_bytes().splitlines()]
    ranked_tokens = sorted(
        (int(row[1]), base64.b64decode(row[0])) for row in rows if len(row) == 2
    )
    return [token for _, token in ranked_tokens if token]
