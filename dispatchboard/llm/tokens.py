"""Token ids of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np

# The words that byte-level tokenizers merge within: contractions, letters, digits, signs, white space.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """The ids of a text as 32-bit integers, the same as under ``tokenizers``.

    Where ids follow the order of merges, as they mostly do, merging by least id
    gives the same tokens, and a faster encoder is used.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, pre = spec["model"].get("vocab"), spec.get("pre_tokenizer") or {}
    merged = [vocabulary.get("".join(pair if isinstance(pair, list) else pair.split(" "))) for pair in spec["model"].get("merges", [])]
    plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True) and not spec.get("normalizer")
    if not plain or not merged or None in merged or any(a >= b for a, b in pairwise(merged)):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    byte_of, special = _byte_of(), {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
