"""Token ids of whole texts for a byte-level ``tokenizers`` file."""

from __future__ import annotations

import numpy as np

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else the next from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` file.

    The merging is left to ``tiktoken``, which gives the same ids about five
    times as fast. Special tokens written out in a text get their own ids.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        file, alphabet = Tokenizer.from_file(path), byte_alphabet()
        special = {t.content: n for n, t in file.get_added_tokens_decoder().items()}
        ranks = {bytes(map(alphabet.__getitem__, token)): n for token, n in file.get_vocab().items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")
