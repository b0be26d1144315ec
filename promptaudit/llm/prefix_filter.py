"""Per-task step of the Jaccard join: prefix-filter a tile of sets and verify the candidate pairs.

A shingle's *rank key* stores its log frequency in the high bits and its hash in the low bits.
Filtering uses several orderings. Each sorts the frequency buckets from rare to common and applies
a different permutation to the hashes within a bucket. Two similar sets share a prefix shingle under
any ordering, so a candidate pair must pass the filter under all of them
(Rong et al., "Efficient and scalable processing of string similarity join", TKDE 2013).
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, log2, shiftleft

_HASH_BITS = 57
_HASH_MASK = (1 << _HASH_BITS) - 1

# Must be odd, so that multiplying by any of its powers permutes the hashes.
_PERMUTATION_MULTIPLIER = 0x9E3779B97F4A7C15


class RankedSet(NamedTuple):
    """A set of `size` shingles that stores only those that also occur in another set."""

    label: int
    size: int
    shared: np.ndarray


def shingle_rank_key(shingle: Column, frequency: Column) -> Column:
    frequency_bucket = shiftleft(floor(log2(frequency)), _HASH_BITS)
    return frequency_bucket.bitwiseOR(shingle.bitwiseAND(_HASH_MASK))


def prefix(ranked_set: RankedSet, threshold: Fraction, order: int) -> list[int]:
    """Return the set's prefix under `order`: one more shingle than a similar set can be missing."""
    hashes = (
        ranked_set.shared * pow(_PERMUTATION_MULTIPLIER, order, 1 << _HASH_BITS)
        & _HASH_MASK
    )
    prefix_length = len(ranked_set.shared) - math.ceil(threshold * ranked_set.size) + 1
    return np.sort(ranked_set.shared & ~_HASH_MASK | hashes)[
        : max(prefix_length, 0)
    ].tolist()


def iter_candidate_masks(
    sets: Sequence[RankedSet], threshold: Fraction, orders: int
) -> Iterator[int]:
    """For each set, yield a bitmask of earlier sets whose prefixes overlap its own in every ordering."""
    inverted_indexes: list[dict[int, int]] = [{} for _ in range(orders)]
    for i, ranked_set in enumerate(sets):
        current_bit = 1 << i
        candidate_mask = current_bit - 1
        for order, inverted_index in enumerate(inverted_indexes):
            overlap_mask = 0
            for shingle in prefix(ranked_set, threshold, order):
                postings = inverted_index.get(shingle, 0)
                overlap_mask |= postings
                inverted_index[shingle] = postings | current_bit
            candidate_mask &= overlap_mask
        yield candidate_mask


def similarity(left: RankedSet, right: RankedSet) -> Fraction:
    aligned = right.shared.take(np.searchsorted(right.shared, left.shared), mode="clip")
    intersection_size = int(np.count_nonzero(aligned == left.shared))
    return Fraction(intersection_size, left.size + right.size - intersection_size)


def links(sets: Sequence[RankedSet], threshold: Fraction, orders: int) -> set[tuple]:
    """Return all similar pairs in the tile as (smaller label, larger label, similarity)."""
    edges = set()
    for ranked_set, candidate_mask in zip(
        sets, iter_candidate_masks(sets, threshold, orders)
    ):
        for candidate in (
            sets[i]
            for i in range(candidate_mask.bit_length())
            if candidate_mask >> i & 1
        ):
            if (
                ranked_set.label != candidate.label
                and (score := similarity(ranked_set, candidate)) >= threshold
            ):
                edges.add((*sorted((ranked_set.label, candidate.label)), float(score)))
    return edges


def merges(
    sets: Sequence[RankedSet], threshold: Fraction, orders: int
) -> set[tuple[int, int]]:
    """Return (old label, new label) pairs that merge the components connected within the tile.

    There are fewer pairs than sets. Sets with the same label are already known to be connected,
    so their similarity is not verified.
    """
    labels = [ranked_set.label for ranked_set in sets]
    component_masks: dict[int, int] = {}
    for i, label in enumerate(labels):
        component_masks[label] = component_masks.get(label, 0) | 1 << i

    for i, candidate_mask in enumerate(iter_candidate_masks(sets, threshold, orders)):
        while candidate_mask := candidate_mask & ~component_masks[labels[i]]:
            j = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << j
            if similarity(sets[i], sets[j]) >= threshold:
                target_label, source_label = sorted((labels[i], labels[j]))
                component_masks[target_label] |= component_masks.pop(source_label)
                labels = [
                    target_label if label == source_label else label for label in labels
                ]
    label_pairs = zip((ranked_set.label for ranked_set in sets), labels)
    return {
        (old_label, new_label)
        for old_label, new_label in label_pairs
        if old_label != new_label
    }
