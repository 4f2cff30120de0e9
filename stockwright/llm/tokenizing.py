"""Encode text with a ``tokenizers`` vocabulary, caching the encoding of each distinct word."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockwright.llm.batches import utf8_bytes

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_CHARS = 32


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_WHITESPACE = _byte_set(b" \t\n\x0b\x0c\r")
# Possible leading bytes of a UTF-8 whitespace character.
_MAYBE_WHITESPACE = _IS_WHITESPACE | _byte_set(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
_IS_COMMA_OR_PERIOD = _byte_set(b",.")
_IS_LOWERCASE_LETTER = _byte_set(b"abcdefghijklmnopqrstuvwxyz")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


class Encoder:
    """A tokenizer wrapper that encodes without adding special tokens, padding or truncating.

    The file is read at construction, so executors do not need a copy. ``word_by_word`` caches
    word encodings, which is several times faster. It requires that the tokenizer encode text
    independently on either side of these split points: the last whitespace before a word, and a
    comma or period after a letter. This holds for byte-level BPE with the standard
    pre-tokenization pattern and for BPE with end-of-word suffixes.
    """

    def __init__(self, path: str | Path, word_by_word: bool = False):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        settings.update(post_processor=None, truncation=None, padding=None)
        self._settings = json.dumps(settings)
        self._word_by_word = word_by_word
        self._known: dict[str, bytes] = {}
        separator_candidates = (
            (token["content"], token["id"])
            for token in settings["added_tokens"]
            if not (
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or token["normalized"]
            )
        )
        self._separator = next(separator_candidates, None)
        special_tokens = [token["content"] for token in settings["added_tokens"]]
        self._starts_word = ~(
            _MAYBE_WHITESPACE | _byte_set(bytes(s.encode()[0] for s in special_tokens))
        )
        # Maximum lookahead that can affect a split, covering special tokens and contractions.
        self.reach = 4 + max(map(len, special_tokens), default=0)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._settings)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a single binary value of packed ``ID_TYPE`` token ids."""
        if not self._word_by_word:
            return pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())
        words = _split_into_words(texts, self._starts_word)
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_per_word = pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        ids_per_text = pa.LargeListArray.from_arrays(words.offsets, ids_per_word)
        return pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary()))

    def _recall(self, words: list[str]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i, encoded in zip(
            cache_misses, self._encode_together([words[i] for i in cache_misses])
        ):
            ids[i] = encoded
            # Frequent words appear early, so a full cache needs no eviction.
            if (
                len(self._known) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_CHARS
            ):
                self._known[words[i]] = encoded
        return ids

    def _encode_together(self, words: list[str], step: int = 256) -> list[bytes]:
        """Encode words in batches joined by a special token, to reduce per-text overhead."""
        if self._separator is None or not words:
            return self._encode_each(words)
        sep, sep_id = self._separator
        texts = [
            sep.join(words[i : i + step]) + sep for i in range(0, len(words), step)
        ]
        encoded = b"".join(self._encode_each(texts, step=1))
        sep_offsets = (
            np.flatnonzero(np.frombuffer(encoded, ID_TYPE) == sep_id) * ID_TYPE.itemsize
        )
        if len(sep_offsets) != len(words):
            # A word contains the separator token, so fall back to encoding words individually.
            return self._encode_each(words)
        starts = [0, *(sep_offsets + ID_TYPE.itemsize).tolist()]
        return [
            encoded[start:stop] for start, stop in zip(starts, sep_offsets.tolist())
        ]

    def _encode_each(self, texts: list[str], step: int = 256) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), step)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + step], add_special_tokens=False
            )
        ]


def _split_into_words(texts: pa.Array, is_word_start: np.ndarray) -> pa.LargeListArray:
    """Split each text into zero-copy word slices that concatenate back to the original text."""
    data, text_offsets = utf8_bytes(texts)
    candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _IS_WHITESPACE[curr_byte] & is_word_start[next_byte]
        | _IS_COMMA_OR_PERIOD[curr_byte] & _IS_LOWERCASE_LETTER[prev_byte]
    )
    # Ignore splits at a text's last byte, where the lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )
