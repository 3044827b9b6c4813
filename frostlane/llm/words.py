"""Vectorized tokenization and shingling of texts into 64-bit hashes in flat numpy arrays."""

from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostlane.llm.batches import expand_runs, sizes_to_offsets, to_bytes_and_offsets

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Whitespace and punctuation in the Latin-1, General Punctuation and CJK Unicode blocks.
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Hashes(NamedTuple):
    """Concatenated hashes of a batch of texts; text i has `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of the text at `text_index`."""
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def padded(self, pad_sizes: np.ndarray, fill_value: int) -> "Hashes":
        """Return a copy with `fill_value` appended `pad_sizes[i]` times to text i."""
        values = np.insert(
            self.values, np.repeat(self.offsets[1:], pad_sizes), fill_value
        )
        return Hashes(values, self.offsets + sizes_to_offsets(pad_sizes))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def word_hashes(texts: pa.Array, separators: str = whitespace) -> Hashes:
    """Split texts on the given ASCII separators and hash each word, lowercasing only A-Z."""
    text_bytes, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    translation_table = bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )
    normalized = text_bytes.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = (word_ends - chunk_starts).view(np.uint64)
        return splitmix64(
            (uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, ends)
    long_word_idx = np.flatnonzero(ends - starts > 8)
    run_idx, chunk_idx = expand_runs(
        (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
    )
    word_idx = long_word_idx[run_idx]
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + 8 * (chunk_idx + 1), ends[word_idx]),
    )
    return Hashes(hashes, np.searchsorted(starts, offsets))


def bare_word_hashes(texts: pa.Array) -> Hashes:
    """Hash the lowercased words of each text, treating punctuation as whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    return word_hashes(normalized, whitespace + punctuation)


def shingle_hashes(words: Hashes, width: int) -> Hashes:
    """Hash every shingle of `width` words in each text, in order. Shorter texts produce none."""
    num_windows = max(len(words.values) - width + 1, 0)
    rolling_hashes = words.values[:num_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += words.values[offset : offset + num_windows]
    text_idx = words.owners()
    same_text = text_idx[:num_windows] == text_idx[width - 1 : width - 1 + num_windows]
    return Hashes(
        splitmix64(rolling_hashes[same_text]),
        sizes_to_offsets(np.maximum(words.sizes() - width + 1, 0)),
    )
