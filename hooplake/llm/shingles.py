"""Word shingling and exact Jaccard matching over a bounded number of shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hooplake.llm.execution import lengths_to_offsets, mix64

# Shingles in more than 1 in this many sets are compared via bitsets, the rest via posting lists.
_COMMON_SHINGLE_THRESHOLD = 64


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each non-null text's distinct word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    split = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    parts = split.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
    dict_encoded = parts.view(pa.binary()).dictionary_encode()
    vocab = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_hashes = vocab_hashes[dict_encoded.indices.to_numpy()[is_word]]

    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingles = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for step in range(shingle_size):
        shingles = mix64(shingles ^ word_hashes[step : step + len(shingles)])
    offsets = (offsets + lengths_to_offsets(padding)).tolist()
    return [
        _distinct(shingles[start : max(end - shingle_size + 1, start)])
        for start, end in pairwise(offsets)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    probes: Iterable[int],
    threshold_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of the Jaccard similarity graph.

    Each set indexed by ``probes`` is compared exactly with every set, and matches at a similarity
    of ``threshold_percent`` or more. Sets that share a label are treated as already connected.
    Stops early once all sets are connected.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    postings = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    shingles = shingles[order]
    offsets = np.flatnonzero(
        np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    )
    counts = np.diff(offsets)

    is_common = counts > max(len(sets) // _COMMON_SHINGLE_THRESHOLD, 1)
    bit_idx = np.repeat(np.arange(is_common.sum(), dtype=np.uint64), counts[is_common])
    bitsets = np.zeros((is_common.sum() // 64 + 1, len(sets)), np.uint64)
    np.add.at(
        bitsets,
        (bit_idx // 64, postings[np.repeat(is_common, counts)]),
        np.uint64(1) << bit_idx % 64,
    )
    is_rare = ~is_common & (counts > 1)
    shingles = shingles[offsets[:-1]]

    labels = labels.copy()
    for probe in probes:
        if (labels == labels[0]).all():
            return
        overlap = np.bitwise_count(bitsets & bitsets[:, probe, None]).sum(
            axis=0, dtype=np.int64
        )
        shingle_idx = np.searchsorted(shingles, sets[probe])
        if rare_postings := [
            postings[offsets[i] : offsets[i + 1]]
            for i in shingle_idx[is_rare[shingle_idx]]
        ]:
            overlap += np.bincount(np.concatenate(rare_postings), minlength=len(sets))
        is_match = 100 * overlap >= threshold_percent * (sizes + sizes[probe] - overlap)
        matched_labels = np.unique(labels[is_match & (labels != labels[probe])])
        if len(matched_labels):
            yield from (
                (int(labels[probe]), label) for label in matched_labels.tolist()
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
