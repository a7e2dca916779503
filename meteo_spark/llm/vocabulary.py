"""Load a fixed, public byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read BPE pieces from a tiktoken rank file, ordered by id. All 256 single-byte pieces must be present.

    The path defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory. The file is only needed
    on the driver.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {DEFAULT_FILE}"
        )
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    entries = (line.rpartition(b" ") for line in vocab_path.read_bytes().splitlines())
    pieces = [
        base64.b64decode(piece)
        for piece, _, _ in sorted(entries, key=lambda entry: int(entry[2]))
    ]
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError(
            f"{vocab_path} can't spell every text, since it lacks some single bytes"
        )
    return pieces
