"""Byte-level BPE tokenization with a public vocabulary specified by the caller."""

import base64
import os
from dataclasses import dataclass

import tiktoken

# Pre-tokenization regex for byte-level BPE. Merges never cross the boundaries between its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARACTERS = 20_000


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialised to executors with its vocabulary, so only the driver needs the file."""

    encoding: tiktoken.Encoding

    @classmethod
    def load(cls, rank_file: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        rank_file = rank_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
        )
        with open(rank_file, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        return cls(
            tiktoken.Encoding(
                rank_file,
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        )

    @property
    def end_of_text(self) -> int:
        """The first unused token id, used as both the end-of-text token and the padding token."""
        return self.encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Return the token ids of the full text, followed by ``end_of_text``.

        Long texts are encoded in chunks that end before a space, where BPE does not merge anyway. A run of 20,000
        characters without a space is split at the chunk limit, which keeps encoding time linear and is still lossless.
        """
        ids, start = [], 0
        while start < len(text):
            end = start + CHUNK_CHARACTERS
            if end < len(text) and (space_index := text.rfind(" ", start + 1, end)) > 0:
                end = space_index
            ids += self.encoding.encode_ordinary(text[start:end])
            start = end
        ids.append(self.end_of_text)
        return ids
