"""Features for the quality classifier: text shape statistics, byte frequencies and hashed word frequencies."""

import re
import string
from zlib import crc32

import numpy as np
import pyarrow as pa

NUM_SHAPE_FEATURES = 15
_NUM_WORD_BUCKETS = 512
NUM_FEATURES = NUM_SHAPE_FEATURES + 256 + _NUM_WORD_BUCKETS

_LOWERCASE_START_PATTERN = re.compile(rb"\. [a-z]")
_SENTENCE_PUNCTUATION = ".,"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    _SYMBOLS,
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` values for each full text. Null texts and texts without words get all zeros."""
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, text in zip(features, texts.cast(pa.binary()), strict=True):
        _fill_feature_row(text.as_py() or b"", row)
    return features


def estimate_word_counts(features: np.ndarray) -> np.ndarray:
    """Return the approximate word count (at least 1) for each row from ``extract_text_features``."""
    return np.exp(10 * features[:, 0])


def _fill_feature_row(text: bytes, row: np.ndarray) -> None:
    word_hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    if not len(word_hashes):
        return
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    word_freqs = np.bincount(
        word_hashes % _NUM_WORD_BUCKETS, minlength=_NUM_WORD_BUCKETS
    ) / len(word_hashes)
    trigram_hashes = word_hashes[:-2] << 30 ^ word_hashes[1:-1] << 15 ^ word_hashes[2:]
    lines = text.split(b"\n")
    row[:NUM_SHAPE_FEATURES] = (
        np.log(len(word_hashes)) / 10,
        *(byte_freqs @ _BYTE_CLASS_MATRIX),
        np.log(len(text) / len(word_hashes)) / 3,
        _count_adjacent_duplicates(np.sort(word_hashes)) / len(word_hashes),
        _count_adjacent_duplicates(np.sort(trigram_hashes)) / len(word_hashes),
        _count_adjacent_duplicates(word_hashes) / len(word_hashes),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / len(text),
        len(_LOWERCASE_START_PATTERN.findall(text)) / (text.count(b". ") + 2),
        word_freqs.max() - 1 / len(word_hashes),
        word_freqs @ word_freqs - 1 / len(word_hashes),
        byte_freqs @ byte_freqs - 1 / len(text),
    )
    row[NUM_SHAPE_FEATURES:] = np.sqrt(np.concatenate([byte_freqs, word_freqs]))


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])
