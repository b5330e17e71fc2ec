"""Pure Python reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import regex

from tests.llm.corpora import Document

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(tokens: list[str], width: int = 5) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def generalised_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def marked_runs(mask: bytearray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", mask)]


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def repeated_passages(
    docs: list[Document], width: int = 50
) -> list[list[tuple[int, int]]]:
    """Return each row's spans covered by ``width``-byte windows that also occur in a document with a lower ID."""
    spans: list[list[tuple[int, int]]] = [[] for _ in docs]
    seen_windows: set[bytes] = set()
    sorted_rows = sorted(
        (doc_id, row) for row, (doc_id, _) in enumerate(docs) if doc_id is not None
    )
    for _, id_group in groupby(sorted_rows, lambda entry: entry[0]):
        windows = []
        for _, row in id_group:
            data = utf8(docs[row][1])
            mask = bytearray(len(data))
            for start in range(len(data) - width + 1):
                windows.append(data[start : start + width])
                if windows[-1] in seen_windows:
                    mask[start : start + width] = b"\x01" * width
            spans[row] = marked_runs(mask)
        seen_windows.update(windows)
    return spans


def similarity_groups(
    docs: list[Document], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    """Cluster documents by Jaccard similarity and return (doc_id, n_shingles, component_id, n_links) per row."""
    tokenized = (
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))
        for _, text in docs
    )
    ngrams = [set(shingles(tokens, width)) for tokens in tokenized]
    min_jaccard = Fraction(threshold)
    components = [{row} for row in range(len(docs))]
    n_links = Counter()
    for a, b in combinations(range(len(docs)), 2):
        if not ngrams[a].isdisjoint(ngrams[b]) and len(
            ngrams[a] & ngrams[b]
        ) >= min_jaccard * len(ngrams[a] | ngrams[b]):
            n_links.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    component_ids = [
        min({docs[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(ngrams[row]), component_ids[row], n_links[row])
        for row, (doc_id, _) in enumerate(docs)
    ]
