"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from storytide.llm.batches import iter_bounded_slices, sizes_to_offsets
from storytide.llm.documents import text_or_empty

# Memory budgets per Python worker: text encoded at once, and the word cache.
TEXT_BYTES = 8 << 20
MAX_CACHE_BYTES = 64 << 20
# Approximate words per cache page. Paging avoids copying the whole cache as it grows.
PAGE_WORDS = 10_000

ID_LIST_TYPE = pa.list_(pa.uint32())
CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": ID_LIST_TYPE})
WHITESPACE_PROBE_TEXT = " It's  3.14,\tNAÏVE\r\ne\u0301 \u0301x\x0b(a)\x0c'll 字 "
# Non-combining letters, and punctuation that commonly follows a word.
LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
TRAILING_PUNCTUATION = ".,;:!?"


class EncodedBatch(NamedTuple):
    """Token ids of consecutive documents; document n has ``ids[offsets[n]:offsets[n + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def sanitize_text() -> Column:
    """Return a non-null ``text`` for ``Vocabulary.encode``, with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


class Vocabulary:
    """A tokenizer for use in Spark tasks. Its file (a few MB) is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"file": Path(path).read_text("utf-8")}
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode each ``text`` without special tokens and append the end id."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(Tokenizer.from_str(state["file"]))
        for batch in batches:
            for row_slice in iter_bounded_slices(
                pc.binary_length(batch["text"]), TEXT_BYTES
            ):
                ids, offsets = self._ended(
                    state["encoder"].encode(batch["text"][row_slice])
                )
                yield EncodedBatch(batch["doc_id"][row_slice], ids, offsets)

    def _ended(self, id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Append the end id to each list and return the flattened ids and their offsets."""
        # Arrow's pool would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        sizes = id_lists.value_lengths().to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(sizes), self._end_id)
        return ids, sizes_to_offsets(sizes + 1)


class TextEncoder:
    """A caching encoder that returns the same ids as running the tokenizer on full texts.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a text's ids are the
    concatenated ids of its words. Each distinct word is then encoded once, for about a 10x speedup.
    """

    def __init__(self, tokenizer: Tokenizer, memo_bytes: int = MAX_CACHE_BYTES) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._memo_bytes = memo_bytes
        self._pages: list[pa.RecordBatch] = []
        self._letters = self._plain_letters()
        self._endings = {
            suffix: self._ids(suffix)
            for suffix in ("", *TRAILING_PUNCTUATION)
            if self._pieces(f"a{suffix}") == ["a", *suffix]
        }
        letters = "".join(map(chr, self._letters))
        suffixes = map(re.escape, self._endings)
        self._plain_word = re.compile(f"([a{letters}]+)({'|'.join(suffixes)})")
        per_word_ids = [
            token_id
            for word in WHITESPACE_PROBE_TEXT.split()
            for token_id in self._ids(word)
        ]
        has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        drops_whitespace = (
            per_word_ids == self._ids(WHITESPACE_PROBE_TEXT) and "" in self._endings
        )
        self.by_word = has_word_suffix and drops_whitespace

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], ID_LIST_TYPE
            )
        encoded_words, text_offsets = _dictionary_encode_words(texts)
        pa.default_memory_pool().release_unused()
        word_ids = self._look_up(encoded_words.dictionary).take(encoded_words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(text_offsets), word_ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        while sum(page.nbytes for page in self._pages) > self._memo_bytes:
            # Evict the newer half, since frequent words tend to be cached first.
            del self._pages[len(self._pages) // 2 :]
        cache = pa.Table.from_batches(self._pages, CACHE_SCHEMA)
        # Use the input words as the build side to avoid a hash table over the whole cache.
        matches = pc.index_in(cache["word"], value_set=words)
        hits = matches.drop_null().to_numpy()
        id_chunks = cache["ids"].filter(matches.is_valid()).chunks
        indices = np.full(len(words), -1)
        indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(hits) + np.arange(len(misses))
        for start in range(0, len(misses), PAGE_WORDS):
            id_chunks.append(
                self._remember(words.take(misses[start : start + PAGE_WORDS]))
            )
        return pa.chunked_array(id_chunks, ID_LIST_TYPE).combine_chunks().take(indices)

    def _remember(self, words: pa.Array) -> pa.ListArray:
        """Encode new words and append them to the last cache page, or to a new one if it is full."""
        ids = pa.array(
            map(self._word, words.to_numpy(zero_copy_only=False)), ID_LIST_TYPE
        )
        partial_page = (
            [self._pages.pop()]
            if self._pages and len(self._pages[-1]) < PAGE_WORDS
            else []
        )
        self._pages.append(
            pa.concat_batches(
                [*partial_page, pa.record_batch([words, ids], CACHE_SCHEMA)]
            )
        )
        return ids

    def _word(self, word: str) -> list[int]:
        """Encode one word. Plain words skip pre-tokenization, which dominates tokenizer runtime."""
        if match := self._plain_word.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._letters))
            return [token.id for token in tokens] + self._endings[match[2]]
        return self._ids(word)

    def _plain_letters(self) -> dict[int, str]:
        """Map each letter that the pre-tokenizer does not split on to its normalized form."""
        normalized_forms = {
            letter: "".join(self._pieces(letter)) for letter in LATIN_LETTERS
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if self._pieces(f"{letter}a{letter}") == [f"{form}a{form}"]
        }

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return the flattened, dictionary-encoded words of all texts and each text's offset."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return words.flatten().dictionary_encode(), words.offsets
