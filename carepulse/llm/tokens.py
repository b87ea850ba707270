"""Token ids of a byte-level BPE vocabulary, given as a file of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How byte-level BPE vocabularies of this family cut a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=4)
def encoding(path: str | None = None) -> tiktoken.Encoding:
    """The tokenizer of ``path``; without one, of the default vocabulary in the folder ``TOKENIZER_DIR`` names.

    ``encode(text, allowed_special="all")`` gives a special token in a text its own id, as the published tokenizer does;
    to ``encode_ordinary`` it is ordinary text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=SPECIAL)
