"""Text tokenization with the ``tokenizers`` library, used for token files and sequence packing."""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from provendor.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    split_words,
    configure_arrow_batch_size,
)

# Token ids are passed between operators as packed bytes of this dtype, which Spark shuffles and hashes as opaque data.
PACKED_ID_DTYPE = np.dtype("<u4")

# Bytes of text to pass to each ``TextEncoder.encode`` call.
TEXT_BYTES_PER_BATCH = 3 * 2**20

_WORD_CACHE_BYTES = 16 * 2**20
_TEXTS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WHITESPACE_TEST_TEXT = " It's 10 km,\t(or 6.2\nmi) \x0b to\x0cthe\r\ncafé ! "
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode`` without added special tokens, truncation or padding.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently. Words repeat
    often, so their ids are kept in a bounded cache, which is several times faster. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        has_word_suffix = bool(
            json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        )
        ignores_whitespace = (
            self._ids([_WHITESPACE_TEST_TEXT]).flatten()
            == self._ids(_WHITESPACE_TEST_TEXT.split()).flatten()
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        only_tags_added = all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
        self._word_by_word = has_word_suffix and ignores_whitespace and only_tags_added
        self._plain = _PlainWords.of(self._tokenizer) if self._word_by_word else None
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text boundary offsets."""
        if self._word_by_word:
            words, word_counts = split_words(texts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._word_ids(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            offsets = id_lists.offsets.to_numpy()[sizes_to_offsets(word_counts)]
        else:
            id_lists = self._ids(texts.to_pylist())
            offsets = id_lists.offsets.to_numpy()
        return np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. New words are cached only if they all fit within the size limit."""
        word_indices = (
            pc.index_in(self._known_words, words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(word_indices) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        known_words = pa.concat_arrays([self._known_words, new_words])
        known_ids = pa.concat_arrays(
            [self._known_ids, self._new_word_ids(new_words.to_pylist())]
        )
        if known_words.nbytes + known_ids.nbytes <= _WORD_CACHE_BYTES:
            self._known_words, self._known_ids = known_words, known_ids
        return known_ids.take(cache_indices[:-1])

    def _new_word_ids(self, words: list[str]) -> pa.ListArray:
        return (
            pa.array(map(self._plain.ids, words), _ID_LIST_TYPE)
            if self._plain
            else self._ids(words)
        )

    def _ids(self, texts: list[str]) -> pa.ListArray:
        id_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_batches)


class _PlainWords:
    """Fast path that calls the tokenizer's model directly for Latin-letter words with an optional final "." or ",".

    Normalising and pre-tokenizing a word costs twice as much as applying the BPE merges. For these words, both steps
    reduce to a per-letter substitution, which is precomputed as a translation table.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalise = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        pieces_by_letter = {
            letter: pre_tokenize(normalise(letter)) for letter in _LATIN_LETTERS
        }
        self._spellings = {
            ord(letter): "".join(text for text, _ in pieces)
            for letter, pieces in pieces_by_letter.items()
        }
        self._endings = {suffix: self._full_ids(suffix) for suffix in ("", ".", ",")}

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Return the fast path if it matches the tokenizer on test words covering every supported letter, else None."""
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return None
        fast_path = cls(tokenizer)
        test_words = (
            _LATIN_LETTERS,
            f"{_LATIN_LETTERS[::-1]}.",
            *(f"The{letter}," for letter in _LATIN_LETTERS),
        )
        return (
            fast_path
            if all(
                fast_path.ids(word) == fast_path._full_ids(word) for word in test_words
            )
            else None
        )

    def ids(self, word: str) -> list[int]:
        """Return the token ids of a word, falling back to the full tokenizer if the fast path does not apply."""
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if match is None:
            return self._full_ids(word)
        return [
            token.id for token in self._merge(match[1].translate(self._spellings))
        ] + self._endings[match[2]]

    def _full_ids(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> WorkerSingleton[TextEncoder]:
    """Broadcast a tokenizer's JSON file to the executors; the file only needs to exist on the driver."""
    configure_arrow_batch_size(spark)
    return WorkerSingleton(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
