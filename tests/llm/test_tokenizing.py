import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storytide.llm.tokenizing import TextEncoder
from tests.llm.corpus import generate_text

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "'s",
    "Σ",
    "İ",
    "\x00",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer, memo_bytes=2000)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_word_level_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.by_word
    assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_latin_characters_match_tokenizer_at_every_word_position(tokenizer):
    chars = map(chr, range(0x370))
    texts = [f"{c} {c}{c}. A{c}e, {c}É! ab{c} ß{c}? n{c};: .{c}" for c in chars]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert TextEncoder(tokenizer).encode(pa.array(texts)).to_pylist() == expected


def test_caching_a_new_word_does_not_copy_the_cache(tokenizer):
    encoder = TextEncoder(tokenizer)
    pool = pa.default_memory_pool()
    words = [f"madeupword{i}" for i in range(100_000)]
    encoder.encode(pa.array(words))
    text = f"{words[-1]} novel {words[0]} {words[54_321]}"
    bytes_before = pool.total_bytes_allocated()
    [ids] = encoder.encode(pa.array([text])).to_pylist()
    assert pool.total_bytes_allocated() - bytes_before < sum(map(len, words))
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    text = f"  {generate_text(random.Random(1), 20)}\n\nend "
    [ids] = TextEncoder(tokenizer).encode(pa.array([text])).to_pylist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
