"""Byte-level BPE vocabularies in tiktoken's rank file format."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import tiktoken

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# File size is capped because vocabularies are broadcast. Public ones are only a few megabytes.
MAX_FILE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), with a pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local rank file. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a rank file, or set TOKENIZER_DIR to the folder that holds them"
            )
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        if rank_file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{rank_file} is too large for a vocabulary")
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def first_free_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoder(self, pattern: str | None = None) -> tiktoken.Encoding:
        """Build an encoder without special tokens. ``pattern`` overrides the vocabulary's regex."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=pattern or self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
