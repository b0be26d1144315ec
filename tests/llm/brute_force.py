"""Brute-force reference implementations that share no code with the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def sliding_windows(items, width):
    return [tuple(items[pos : pos + width]) for pos in range(len(items) - width + 1)]


def positions_to_spans(positions):
    """Merge a set of positions into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def repeats(texts, window):
    """Deduplicate substrings and return the removed spans and remaining bytes per document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), set()
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                removed.update(range(pos, pos + window))
            seen.add(data[pos : pos + window])
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        result[doc_id] = positions_to_spans(removed), deduplicated
    return result


def jaccard_components(texts, shingle_words, threshold):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_words, len(words))))
            if words
            else set()
        )
    labels = {doc_id: doc_id for doc_id in texts}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(set_a), len(set_b)))
        if min_size * min_jaccard.denominator < max_size * min_jaccard.numerator:
            continue
        overlap = len(set_a & set_b)
        if (
            overlap
            and overlap >= min_jaccard * (len(set_a) + len(set_b) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def leaks(texts, items, width=10):
    """Return each document's word count, contaminated word positions and matched item ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for ngram in sliding_windows(words, min(width, len(words))) if words else []:
            items_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        words, matched_positions, matched_items = tokenize(text), set(), set()
        for length in lengths:
            for pos, ngram in enumerate(sliding_windows(words, length)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(pos, pos + length))
                    matched_items |= items_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            matched_positions,
            sorted(str(item) for item in matched_items - {None}),
        )
    return result


def compute_text_metrics(text):
    """Count words, their code points, symbols, duplicate lines and words in repeated 8-grams."""
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def unigram_scorer(training_texts):
    """Build a scorer returning (token count, known token count, training size, log10 score)."""

    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    training_size = counts.total()

    def score(text):
        frequencies = [counts[token] for token in tokenize(text)]
        log_prob = sum(
            math.log10((c + 0.1) / (training_size + 0.1 * (len(counts) + 1)))
            for c in frequencies
        )
        return (
            len(frequencies),
            sum(c > 0 for c in frequencies),
            training_size,
            log_prob,
        )

    return score


def context_tree_scorer(training_texts, depth):
    """Build a context tree weighting scorer that returns a text's log10 probability.

    A bit's probability is defined as the ratio of the root's weighted probability after and before
    counting that bit. Arithmetic uses exact fractions until the logarithm is taken.
    """

    def iter_bit_contexts(text):
        data = (
            b"\xff" * depth
            + " ".join(split_words(ascii_lower(text))).encode()
            + b"\xff"
        )
        for pos in range(depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], data[pos - depth : pos], int(bits[bit_index])

    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for bit_prefix, context, bit in iter_bit_contexts(text):
            for offset in range(depth + 1):
                counts[bit_prefix, context[offset:]][bit] += 1
                if offset:
                    children[bit_prefix, context[offset:]].add(context[offset - 1 :])

    @cache
    def kt_estimate(zeros, ones):
        numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
        return Fraction(numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones))

    @cache
    def weighted_prob(bit_prefix, node, context=None, bit=None):
        if context is not None and not context.endswith(node):
            return weighted_prob(bit_prefix, node)
        zeros, ones = counts[bit_prefix, node]
        node_estimate = kt_estimate(zeros + (bit == 0), ones + (bit == 1))
        if len(node) == depth:
            return node_estimate
        child_nodes = children[bit_prefix, node] | (
            {context[-len(node) - 1 :]} if context else set()
        )
        return (
            node_estimate
            + math.prod(
                weighted_prob(bit_prefix, child, context, bit) for child in child_nodes
            )
        ) / 2

    def score(text):
        return sum(
            math.log10(
                weighted_prob(bit_prefix, b"", context, bit)
                / weighted_prob(bit_prefix, b"")
            )
            for bit_prefix, context, bit in iter_bit_contexts(text)
        )

    return score
