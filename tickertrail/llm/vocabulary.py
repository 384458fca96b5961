"""Byte-level BPE vocabularies loaded from tiktoken rank files."""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for these vocabularies. Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
_WHITESPACE_RUN_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}")
# SPLIT_PATTERN overflows the regex stack on a non-trailing whitespace run ten times this long.
_MAX_SAFE_CHARS = 100_000


class Vocabulary:
    """BPE vocabulary loaded from ``path``, which defaults to `DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    The rank file (about 1 MB) is serialized with the tasks, so executors need no local copy.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = (line.split() for line in self._ranks.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @property
    def size(self) -> int:
        """The vocabulary size: the highest token ID plus one."""
        return self._encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token IDs. There are no special tokens, so all IDs are below `size`."""
        if len(text) < _MAX_SAFE_CHARS:
            return self._encoding.encode_ordinary(text)
        # The last character of a whitespace run starts the next pre-token, so split just before it.
        long_runs = (
            run
            for run in _WHITESPACE_RUN_PATTERN.finditer(text)
            if len(run[0]) >= _MAX_SAFE_CHARS
        )
        boundaries = [
            0,
            *[run.end() - 1 for run in long_runs if run.end() < len(text)],
            len(text),
        ]
        chunks = (text[start:end] for start, end in zip(boundaries, boundaries[1:]))
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def decode(self, ids: list[int]) -> str:
        """Decode token IDs back to text."""
        return self._encoding.decode(ids)
