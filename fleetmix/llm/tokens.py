"""Batch tokenization of texts, using a Hugging Face `tokenizers` tokenizer file."""

import os
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetmix.llm.arrays import (
    lengths_to_bounds,
    from_binary_array,
    concat_ranges,
    to_binary_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 50
_WORDS_PER_GATHER = 2**14
_PUNCTUATION = ".,"

# Latin, Greek and Cyrillic letters, whose classification is stable across Unicode versions.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class BatchTokenizer:
    """Batch encoder that matches the tokenizer's full-text output, without adding special tokens.

    A standard byte-level tokenizer never merges across word boundaries, so texts are split into
    words and each distinct word is encoded once and cached, which is several times faster. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._memory = (
            _WordCache(tokenizer) if _splits_at_word_ends(tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat unsigned token ids and per-text bounds. Null texts have no tokens."""
        if not self._memory:
            return _encode(self._tokenizer, texts.fill_null("").to_pylist())
        data, bounds = from_binary_array(texts)
        split_offsets = _find_split_offsets(data, bounds)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        cache_indices = self._memory.places_of(words.dictionary).take(
            words.indices.to_numpy()
        )
        ids, word_bounds = self._memory.ids_at(cache_indices)
        return ids, word_bounds[np.searchsorted(split_offsets, bounds)]


class _WordCache:
    """Cache of token ids by word. It is cleared once it exceeds `_MAX_CACHED_WORDS`."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(char): pre_tokenize(char)[0][0] for char in f" {_LETTERS}"
        }
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._forget()

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding any cache misses. Words must be distinct."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        cache_indices = np.full(len(words), -1, np.int32)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).cast(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(new_words, f"^ [{_LETTERS}]+$"))
        for plain in (True, False):
            mask = is_plain == plain
            cache_indices[misses[mask]] = len(self._words) + np.arange(mask.sum())
            self._add(new_words.filter(mask), plain=plain)
        return cache_indices

    def ids_at(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word bounds for the given cache indices."""
        lengths = np.diff(self._bounds).take(cache_indices)
        parts = [self._ids[:0]]
        for start in range(0, len(cache_indices), _WORDS_PER_GATHER):
            chunk = slice(start, start + _WORDS_PER_GATHER)
            parts.append(
                self._ids.take(
                    concat_ranges(
                        self._bounds.take(cache_indices[chunk]), lengths[chunk]
                    )
                )
            )
        return np.concatenate(parts), lengths_to_bounds(lengths)

    def _add(self, words: pa.Array, plain: bool) -> None:
        """Encode and cache words. Plain words (a space, then letters) skip pre-tokenization."""
        word_list, (_, bounds) = words.to_numpy(
            zero_copy_only=False
        ).tolist(), from_binary_array(words)
        chunks = [
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        if plain:
            ids, _ = _encode(
                self._merger,
                ["".join(chunk).translate(self._spelling) for chunk in chunks],
            )
        else:
            ids, _ = _encode(self._tokenizer, chunks, pretokenized=True)
        token_bounds = lengths_to_bounds(self._token_bytes[ids])
        ends = np.searchsorted(token_bounds, bounds[1:])
        if plain and not np.array_equal(
            token_bounds.take(ends, mode="clip"), bounds[1:]
        ):
            return self._add(words, plain=False)
        self._words = pa.concat_arrays([self._words, words.cast(self._words.type)])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])

    def _forget(self) -> None:
        self._words, self._bounds = pa.array([], pa.large_binary()), np.zeros(
            1, np.int64
        )
        self._ids = np.zeros(0, np.min_scalar_type(len(self._token_bytes) - 1))


def _encode(
    tokenizer: Tokenizer, inputs: list, pretokenized: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode_batch_fast([item], pretokenized, add_special_tokens=False)
        for item in inputs
    )
    ids = [encoding.ids for (encoding,) in encodings]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
        list(map(len, ids))
    )


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            t.content.isalpha() or {*t.content} & {" ", *_PUNCTUATION}
            for t in added_tokens
        )
    )


def _find_split_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return guaranteed token boundaries: text bounds, and spaces or punctuation after a word.

    A full stop or comma is a split point only after an ASCII or Latin-1 letter or a digit.
    A space is a split point unless the two preceding bytes could end another whitespace character.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = True
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    prev_byte_pairs = np.ndarray(len(data), ">u2", padded, strides=(1,))

    whitespace_chars = (char for char in map(chr, range(0x3001)) if char.isspace())
    space_offsets = np.flatnonzero(data == ord(" "))
    is_split[
        space_offsets[
            ~_build_utf8_suffix_table(whitespace_chars)[prev_byte_pairs[space_offsets]]
        ]
    ] = True

    alnum_chars = (char for char in map(chr, range(0x100)) if char.isalnum())
    punct_offsets = np.flatnonzero(
        np.logical_or.reduce([data == ord(char) for char in _PUNCTUATION])
    )
    is_split[
        punct_offsets[
            _build_utf8_suffix_table(alnum_chars)[prev_byte_pairs[punct_offsets]]
        ]
    ] = True
    return np.flatnonzero(is_split)


def _build_utf8_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that can end any of `characters` in UTF-8."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table.ravel()
