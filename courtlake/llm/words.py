"""Vectorized word tokenization and hashing over Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20

# Stop words by language: articles, common prepositions, conjunctions and auxiliaries.
COMMON_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from had has have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine einen für im ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
COMMON_WORDS = tuple(sorted(set(" ".join(COMMON_WORDS_BY_LANGUAGE.values()).split())))

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: ``codes`` index a ``vocabulary`` of hashes.

    The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array | None = None

    def stems(self, prefix_length: int) -> "Words":
        """Stem each word by truncating it to ``prefix_length`` characters."""
        stems = pc.utf8_slice_codeunits(
            self.spellings, 0, prefix_length
        ).dictionary_encode()
        hashes = hash_words(f"{stem}-" for stem in stems.dictionary.to_pylist())
        return Words(hashes[stems.indices.to_numpy()], self.codes, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return self.vocabulary[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def grams(self, pattern: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every n-gram that does not cross a text boundary.

        ``pattern`` lists relative word offsets: ``(0, 1)`` is a bigram and ``(0, 2)`` a skip-gram.
        """
        word_hashes = self.hashes()
        text_indices = self.owners()
        count = max(len(word_hashes) - pattern[-1], 0)
        hashes = word_hashes[:count]
        for offset in pattern[1:]:
            hashes = extend_hashes(
                hashes + np.uint64(offset), word_hashes[offset : offset + count]
            )
        starts = np.flatnonzero(text_indices[:count] == text_indices[pattern[-1] :])
        return hashes[starts], starts


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``max_bytes`` of ``text``, not counting the last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since idle workers stay alive during later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """Split UTF-8 bytes at the given start offsets into a dictionary-encoded string array."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    substrings = pa.LargeStringArray.from_buffers(
        len(starts), offsets, pa.py_buffer(data)
    )
    return substrings.dictionary_encode()


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash lowercase words with the same hash function as ``split_words``."""
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(word.encode()) for word in words), np.uint64
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize non-null texts into lowercase runs of letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data, offsets = _bytes_and_offsets(normalized)
    in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    prev_in_word = np.insert(in_word, 0, False)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    words = _split_at_offsets(data[in_word], np.flatnonzero(is_word_start[in_word]))
    return Words(
        hash_words(words.dictionary.to_numpy(zero_copy_only=False)),
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
        words.dictionary,
    )


def extend_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next element, mixing with the SplitMix64 finalizer."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + next_values
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.insert(np.cumsum(lengths), 0, 0).astype(np.int32), values
    )
