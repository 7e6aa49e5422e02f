"""Brute-force reference implementations of the operators, written directly from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_near_duplicates(
    texts: Mapping[int, str | None], threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each id's shingle count and connected component, comparing all pairs that share a shingle."""
    shingle_sets = {i: shingles(text) for i, text in texts.items()}
    inverted_index = defaultdict(list)
    for i, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    components = {i: {i} for i in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if b not in components[a] and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {i: (len(shingle_sets[i]), min(components[i])) for i in shingle_sets}


def greedy_string_tiling(
    item: Sequence, text: Sequence, min_match: int
) -> list[tuple[int, int, int]]:
    """Compute a greedy string tiling by trying every pair of start offsets for each tile."""
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        n = 0
        while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]:
            n += 1
        return n

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], text[j : j + length] = [object()] * length, [
            object()
        ] * length


def coverage(item: str, text: str, min_match: int = 4) -> float:
    item_words, text_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (item, text)
    )
    return sum(
        length for *_, length in greedy_string_tiling(item_words, text_words, min_match)
    ) / max(len(item_words), 1)


def count_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_ip(value: str) -> bool:
        return all(float(octet) <= 255 for octet in value.split("."))

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
