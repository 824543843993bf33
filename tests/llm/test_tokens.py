"""Token ids against the tokenizer that defines them."""

import os

import pytest
from tokenizers import Tokenizer

from dispatchboard.llm.tokens import text_encoder

TEXTS = ["", " ", "   ", "It's  two\n\n\tlines ", "déjà 日本 \U0001f600 42nd", "a<|endoftext|>b", "x\0y", "ab" * 50_000, " " * 50_000 + "x", "'LL we'll"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    wanted = Tokenizer.from_file(path)
    for text in TEXTS:
        assert text_encoder(path)(text).tolist() == wanted.encode(text, add_special_tokens=False).ids
