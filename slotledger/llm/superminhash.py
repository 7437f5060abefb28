"""Compute word shingles and their SuperMinHash signatures for batches of texts.

Based on Ertl, "SuperMinHash: a new minwise hashing algorithm for Jaccard similarity estimation"
(2017). Each element has its own permutation of the signature slots and draws a value between j and
j + 1 for its j-th slot. This stops one element from supplying many slot minima by chance, which
reduces variance. It also allows early termination: once every slot is filled, no later rank can
produce a smaller value.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_EMPTY = np.iinfo(np.uint64).max
_CHUNK_BYTES = 1 << 19


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about 512 KiB of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class ShingleSets:
    """Flattened shingle sets, where text ``i`` has ``sizes[i]`` distinct, sorted 64-bit hashes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        is_word = pc.not_equal(parts.flatten(), "")
        words = parts.flatten().filter(is_word).dictionary_encode()
        text_ids = parts.value_parent_indices().filter(is_word).to_numpy()
        vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))

        # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
        padded = np.zeros(len(words) + width * len(texts), np.uint64)
        padded[np.arange(len(words)) + width * text_ids] = word_hashes[
            words.indices.to_numpy()
        ]
        n_words = np.bincount(text_ids, minlength=len(texts))
        counts = np.maximum(n_words - width + 1, n_words > 0)
        n_skipped = n_words + width - counts
        starts = np.arange(counts.sum()) + np.repeat(
            np.cumsum(n_skipped) - n_skipped, counts
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = _mix_bits(hashes + padded[starts + offset])

        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            text_hashes.sort()
        set_ids = np.repeat(np.arange(len(texts)), counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (set_ids[1:] != set_ids[:-1])
        return cls(
            hashes[is_first], np.bincount(set_ids[is_first], minlength=len(texts))
        )

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes.view(np.int64), np.cumsum(self.sizes)[:-1])

    def signatures(self, n_slots: int) -> np.ndarray:
        """Return one row of ``n_slots`` values per set, vectorising each rank across all sets."""
        minima = np.full((len(self.sizes), n_slots), _EMPTY)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)

        def draw(
            elements: np.ndarray | slice, rank: int
        ) -> tuple[np.ndarray, np.ndarray]:
            bits = _mix_bits(self.hashes[elements] + (rank + 1) * _GAMMA % 2**64)
            swap_idx = rank + ((bits >> 32) * (n_slots - rank) >> 32)
            return swap_idx.view(np.int64), (bits & 0xFFFFFFFF) | (rank << 32)

        def update_minima(
            sets: np.ndarray, slot: np.ndarray, value: np.ndarray
        ) -> np.ndarray:
            """Update slot minima and return a mask of elements whose sets have empty slots."""
            np.minimum.at(minima.reshape(-1), sets * n_slots + slot, value)
            return (minima == _EMPTY).any(axis=1)[sets]

        # Large sets are complete after rank 0, so only the rest need explicit permutations.
        first_slot, value = draw(slice(None), 0)
        elements = np.flatnonzero(update_minima(set_ids, first_slot, value))
        permutations = np.tile(
            np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
        )
        offsets = np.arange(len(elements)) * n_slots
        permutations[offsets + first_slot[elements]] = 0
        for rank in range(1, n_slots):
            if not len(elements):
                break
            swap_idx, value = draw(elements, rank)
            slot = permutations[offsets + swap_idx]
            permutations[offsets + swap_idx] = permutations[offsets + rank]
            is_active = update_minima(set_ids[elements], slot, value)
            elements, offsets = elements[is_active], offsets[is_active]
        return minima

    def band_keys(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Hash each LSH band of ``rows_per_band`` slots, seeded by index to distinguish bands."""
        banded = self.signatures(n_bands * rows_per_band).reshape(
            -1, n_bands, rows_per_band
        )
        keys = _mix_bits(np.arange(n_bands, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = _mix_bits(keys + banded[:, :, row])
        return keys.view(np.int64)
