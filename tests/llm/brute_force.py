"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def simhash(text, shingle_words=4):
    words = split_words(text)
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def cosine_similar_pairs(vectors, min_cosine=0.9):
    """Return the pairs of row indices whose cosine similarity is at least ``min_cosine``."""
    matrix = np.array(vectors, np.float32).astype(np.float64)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return [
        tuple(pair)
        for pair in np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
        ).tolist()
    ]


def remove_repeated_substrings(texts, length):
    """Map each document ID to its byte length, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = len(data), spans, remaining
    return results


def unigram_scores(training_texts, texts):
    """Map each document ID to its token count, in-vocabulary count and add-one log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    results = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        results[doc_id] = len(token_counts), sum(map(bool, token_counts)), score
    return results
