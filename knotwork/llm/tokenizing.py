"""Tokenize text using a tokenizer file from the `tokenizers` library.

A tokenizer spends most of its time on repeated words. To avoid that, texts are split at boundaries
that no token spans, each distinct word is encoded once, and Arrow gathers the cached ids.
"""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from knotwork.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    to_bytes_and_offsets,
)

# Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Target text size per call, to amortize the cost of rehashing the cached words on every call.
BYTES_PER_CALL = 4 * 2**20

_MAX_CACHE_BYTES = 80 * 2**20
_ENCODE_BATCH_SIZE = 128

# A space or line feed followed by letters whose byte length does not depend on case.
_PLAIN_WORD = r"^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+$"

# The symbols for space and line feed in byte-level vocabularies.
_SPACE_SYMBOLS = "ĠĊ"

# Covers every kind of word boundary. Used to check that per-word and whole-text encoding agree.
_PROBE_TEXT = "It's a, two.  Of the 1,024.50...\n\nété, à\tB. c,\n d\u00a0 e \u0301f.g (h).\r\n'll x.\n"

Encoded = tuple[np.ndarray, np.ndarray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_shared_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], Encoded]:
    """Broadcast a tokenizer and return an encode function for use on executors.

    The function returns the concatenated ids, with `end_id` after each text, and per-text offsets.
    Only the driver reads the tokenizer file, whose size depends on the vocabulary, not the corpus.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> Encoded:
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = broadcast.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = WordEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


class WordEncoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`.

    Truncation and padding are disabled. Falls back to encoding whole texts if the tokenizer is not
    byte-level or its tokens span words.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letter_bytes = _letter_bytes(self._tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" x ".join([*added_tokens, _PROBE_TEXT])])
        self.by_word = "ByteLevel" in str(
            self._tokenizer.pre_tokenizer
        ) and np.array_equal(
            self._encode_by_word(probe)[0], self._encode_each(probe)[0]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of `texts` and the per-text offsets into them."""
        return self._encode_by_word(texts) if self.by_word else self._encode_each(texts)

    def _encode_by_word(self, texts: pa.Array) -> Encoded:
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = to_bytes_and_offsets(
            self._look_up(to_binary_array(data, boundaries))
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        return ids.view(ID_TYPE), offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any new words.

        Cached words come first so that dictionary encoding preserves their indices.
        """
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[n_cached:].cast(pa.string())
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        groups = self._encode_plain(new_words.filter(is_plain)), self._encode_each(
            new_words.filter(~is_plain)
        )
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        new_ids = pa.concat_arrays(
            [to_binary_array(*encoded) for encoded in groups]
        ).take(inverse_order)
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return self._ids.take(dict_array.indices[n_cached:])

    def _encode_plain(self, words: pa.Array) -> Encoded:
        """Encode plain words in concatenated batches, deriving offsets from letter byte counts."""
        data, offsets = to_bytes_and_offsets(words)
        ids, _ = self._encode_each(
            to_binary_array(data, np.append(offsets[:-1:_ENCODE_BATCH_SIZE], len(data)))
        )
        token_ends = lengths_to_offsets(self._letter_bytes[ids])
        word_ends = offsets - np.arange(len(offsets))
        if token_ends[-1] != word_ends[-1]:
            return self._encode_each(words)
        return ids, np.searchsorted(token_ends, word_ends)

    def _encode_each(self, texts: pa.Array) -> Encoded:
        ids, offsets = array("I"), [0]
        for text in texts.cast(pa.string()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.extend(encoding.ids)
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)


def _letter_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each byte-level token's byte length by id, excluding leading spaces and line feeds."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        sizes[token_id] = len(token.removesuffix(suffix).lstrip(_SPACE_SYMBOLS))
    return sizes


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return whether a word boundary precedes each byte after the first.

    A boundary is where a space or line feed follows a visible character, or where a comma or period
    follows a letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > ord(" ")) & (previous <= ord("~"))
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range with no whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    after_letter[1:] |= (
        (data[:-2] == 0xC3) & (previous[1:] != 0x97) & (previous[1:] != 0xB7)
    )
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    return after_visible & is_space | after_letter & is_punctuation
