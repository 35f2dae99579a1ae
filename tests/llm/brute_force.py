"""Brute-force reference implementations of the operators for tests. Texts are dictionaries keyed by document ID."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

Texts = Mapping[int, str | None]

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_stream(
    texts: Texts, name: str, eos_id: int
) -> dict[int, tuple[int, list[int]]]:
    """Return each document's start offset in the token stream and its token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    result = {}
    start = 0
    for doc_id in sorted(texts):
        ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            eos_id,
        ]
        result[doc_id], start = (start, ids), start + len(ids)
    return result


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def repeated_substrings(
    texts: Texts, min_bytes: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's removed byte ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, mask = [
            data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + min_bytes] = b"x" * min_bytes
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result[doc_id] = [match.span() for match in re.finditer(b"x+", mask)], remaining
    return result


def shingles(line: str, size: int = 8) -> set[str]:
    return {line[i : i + size] for i in range(max(1, len(line) - size + 1))}


def repeated_lines(texts: Texts, threshold: float = 0.8) -> dict[int, list[int]]:
    """Return the line numbers removed from each document as near-duplicates.

    Uses prefix filtering: under any common ordering, two sets that meet the Jaccard threshold share an item in
    their prefixes, so only those pairs need to be compared.
    """
    line_records = [
        (doc_id, line_number, line)
        for doc_id in sorted(texts)
        for line_number, line in enumerate((texts[doc_id] or "").split("\n"))
        if line.strip(" \t\v\f\r")
    ]
    shingle_sets = {line: shingles(line) for _, _, line in line_records}
    prefix_index = defaultdict(list)
    for line, line_shingles in shingle_sets.items():
        for shingle in sorted(line_shingles, key=hash)[
            : 2 + int((1 - threshold) * len(line_shingles))
        ]:
            prefix_index[shingle].append(line)
    pairs = {
        pair
        for lines in prefix_index.values()
        for pair in itertools.combinations(lines, 2)
    }
    roots = connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in pairs
            if len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= threshold
        ),
    )
    seen = set()
    removed = {doc_id: [] for doc_id in texts}
    for doc_id, line_number, line in line_records:
        if roots[line] in seen:
            removed[doc_id].append(line_number)
        seen.add(roots[line])
    return removed


def similar_vectors(
    vectors: Mapping[int, list | None], min_cosine: float = 0.95
) -> list[tuple]:
    """Return each vector's ID, degree in the similarity graph, component ID, and whether it is kept."""
    vectors_by_dim, edges = defaultdict(dict), []
    for vec_id, vector in vectors.items():
        values = np.array(vector or [], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            vectors_by_dim[len(values)][vec_id] = values / np.linalg.norm(values)
    for unit_vectors in vectors_by_dim.values():
        ids, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(matrix @ matrix.T >= min_cosine)
            if a != b
        ]
    roots = connected_components(vectors, edges)
    degree = Counter(a for a, _ in edges)
    return [
        (vec_id, degree[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in sorted(vectors)
    ]
