"""Encode batches of texts as token ids."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from millrace.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    strings_from_buffers,
    utf8_bytes,
)

_WORDS_PER_CALL = 256
# Frequent words appear early, so the cache needs no eviction and stops growing when full.
_WORD_CACHE_SIZE = 1 << 19


class Encoder:
    """Encode texts using a ``tokenizers`` JSON definition, treating special tokens as plain text.

    Byte-level tokenizers never merge across words, so each word is encoded once and its ids are
    cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._memory = (
            pa.array([], pa.large_string()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        if not self._by_word:
            return self._encode_each(texts.fill_null(""))
        data, offsets = utf8_bytes(texts)
        is_split_point = _safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = strings_from_buffers(data, split_points).dictionary_encode()
        ids, starts, ends = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        sizes = (ends - starts)[word_indices]
        return (
            ids[concat_ranges(starts[word_indices], sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(split_points, offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids and each distinct word's start and end offset, encoding cache misses."""
        cached_words, ids, offsets = self._memory
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids, new_offsets = self._encode_words(new_words)
        ids, offsets = np.append(ids, new_ids), np.append(
            offsets, len(ids) + new_offsets[1:]
        )
        if len(cached_words) < _WORD_CACHE_SIZE:
            self._memory = pa.concat_arrays([cached_words, new_words]), ids, offsets
        return ids, offsets[cache_indices], offsets[cache_indices + 1]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode adjacent words that can't merge in one call, then split the ids by byte offset."""
        data, offsets = utf8_bytes(words)
        is_batch_start = ~_safe_split_points(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(strings_from_buffers(data, offsets[is_batch_start]))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        encoded = [
            encode(string, add_special_tokens=False).ids
            for string in strings.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer splits in any wider context.

    It always splits before a space or newline that follows visible ASCII, before a space that
    precedes visible ASCII, and after a single newline between two such characters.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:]
    is_split_point[:-2] |= is_space[:-1] & is_visible[1:]
    is_split_point[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_split_point
