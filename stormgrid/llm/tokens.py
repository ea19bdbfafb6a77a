"""Tokenize full texts on the executors."""

from __future__ import annotations

import os
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stormgrid.llm.batches import slice_by_bytes, to_python_strings

END_ID = 2

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# Preferred tokenization batch size, in bytes of text.
ENCODING_BYTES = 3 << 20

# Default word cache size per worker, enough for nearly a million words. A smaller cache
# trades speed for memory and produces the same ids.
WORD_CACHE_BYTES = 16 << 20

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = 0xC2, 0x9A, 0x80, 0x81

# Uncached words are encoded in one call, delimited by this noncharacter as an added token.
_SEPARATOR = "\ufdd0"

_PROBE_TEXT = " It's  one test,\nof the\n\n 12 345 ways.\r\n\tÉté  (in a) line  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Text encoder that broadcasts a ``tokenizers`` file and loads it lazily, once per worker."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        eos_token_id: int = END_ID,
        remembered_bytes: int = WORD_CACHE_BYTES,
    ) -> None:
        self._remembered_bytes = remembered_bytes
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._end = struct.pack("<I", eos_token_id)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text, untruncated, as ``ID_TYPE`` token ids followed by the EOS id."""
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = WordCache(
                worker_state["definition"], self._remembered_bytes
            )
        return [ids + self._end for ids in worker_state["words"].encode(texts)]


class WordCache:
    """Cache of token ids by word. A lookup is many times faster than encoding the word.

    Caching is only correct if no token spans a word boundary, which holds for typical byte-level
    and word-level vocabularies. If a probe check fails, texts are encoded whole instead.
    """

    def __init__(
        self, definition: str, remembered_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        self._remembered_bytes = remembered_bytes
        self._definition = definition
        self._parted = _load_tokenizer(definition)
        expected = _encode_text(self._parted, _PROBE_TEXT)
        self._parted.add_special_tokens([_SEPARATOR])
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self.by_word = self._word_by_word(pa.array([_PROBE_TEXT])) == [expected]

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._word_by_word(texts)
            if self.by_word
            else [*map(self._whole, to_python_strings(texts))]
        )

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = _split_words(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_by_text = pa.LargeListArray.from_arrays(word_lists.offsets, ids)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding any cache misses.

        The hash table is built on ``words`` rather than on the cache to keep it small.
        """
        match_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1, dtype=np.int32)
        cache_indices[match_indices] = np.arange(len(match_indices), dtype=np.int32)
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._each(new_words[chunk])
                    for chunk in slice_by_bytes(new_words, 2048)
                ),
            ]
        )
        all_words = pa.concat_arrays([self._words, new_words])

        # Frequent words tend to be cached first, so evict the newest entries on overflow.
        num_cached = (
            len(self._words)
            if all_words.nbytes > self._remembered_bytes
            else len(all_words)
        )
        self._words, self._ids = all_words[:num_cached], ids[:num_cached]
        return ids.take(cache_indices[:-1])

    def _each(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.join([*to_python_strings(words), ""])
        [encoded] = self._parted.encode_batch_fast([joined], add_special_tokens=False)
        ids = np.array(encoded.ids, ID_TYPE)
        sep_indices = np.flatnonzero(ids == self._parted.token_to_id(_SEPARATOR))
        if len(sep_indices) != len(words):
            return pa.array(
                map(self._whole, to_python_strings(words)), pa.large_binary()
            )
        offsets = (
            np.append(0, sep_indices - np.arange(len(sep_indices))) * ID_TYPE.itemsize
        )
        return _array_from_offsets(
            pa.large_binary(), offsets, np.delete(ids, sep_indices)
        )

    def _whole(self, text: str) -> bytes:
        return _encode_text(self._unchanged, text)

    @cached_property
    def _unchanged(self) -> Tokenizer:
        return _load_tokenizer(self._definition)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def _split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split before whitespace after a word, and before a period or comma after an ASCII letter."""
    texts = texts.fill_null("").cast(pa.large_binary())
    data = np.frombuffer(
        b"".join([*texts.to_numpy(zero_copy_only=False), b" "]), np.uint8
    )
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_punct = (data == ord(".")) | (data == ord(","))
    is_letter = (data | 32) - ord("a") < 26
    is_boundary = np.append(
        True, is_space[1:] & ~is_space[:-1] | is_punct[1:] & is_letter[:-1]
    )
    for byte in _UNICODE_SPACE_BYTES:
        is_boundary[2:] &= data[:-2] != byte
    text_offsets = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _array_from_offsets(pa.large_string(), word_offsets, data)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )


def _array_from_offsets(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
