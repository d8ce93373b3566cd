"""A published byte-level BPE vocabulary, as a value that travels with the tasks that use it."""

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# How the GPT-2 family of vocabularies cuts a text before merging bytes. The atomic group changes no match; it lets the
# encoder search the common alternatives in one step.
SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# The encoder cannot take a run of a million like characters, so texts reach it in stretches. A stretch ends where a
# word meets white space, which changes no token; only a run longer than a whole stretch is cut inside.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,65536}(?:\Z|(?<=\S)(?=[ \n]))|.{1,65536}", re.DOTALL
)


@dataclass(frozen=True)
class Tokenizer:
    """The content of a rank file, with a base64 token and its id on each line. The next free id ends a document."""

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a rank file on the submitting machine; by default the multilingual one in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.rank_lines).hexdigest()

    @property
    def end_token(self) -> int:
        return max(map(int, self.rank_lines.split()[1::2])) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_token < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        fields = self.rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        special = {"<|endoftext|>": self.end_token}
        return tiktoken.Encoding(
            self.sha256,
            pat_str=self.pattern,
            mergeable_ranks=ranks,
            special_tokens=special,
        )

    def document_encoder(self) -> Callable[[str], bytes]:
        """A function from a text to its ids and the end token, in ``dtype``. No text can spell the end token."""
        encode = partial(self.encoding().encode_to_numpy, disallowed_special=())
        dtype = self.dtype
        end = np.array([self.end_token], dtype)
        return (
            lambda text: np.concatenate(
                [*map(encode, _TEXT_CHUNK_PATTERN.findall(text)), end]
            )
            .astype(dtype)
            .tobytes()
        )
