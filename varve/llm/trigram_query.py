"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased. A query may produce false positives, but
never false negatives. Patterns are assumed to be compiled with ``re.ASCII``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# Subpatterns that match more strings than this are not expanded into an exact set.
_MAX_EXACT_STRINGS = 12


class Query(NamedTuple):
    """A boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[bytes | Query]


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> bytes | Query:
    """Build the trigram query for a pattern, or return ``MATCH_ALL`` if it requires no trigram."""
    return _query_from_sequence(syntax.parse(pattern, re.ASCII))


def all_of(terms: Iterable[bytes | Query]) -> bytes | Query:
    """Return the simplified conjunction of the terms."""
    terms = frozenset(terms) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Query(True, terms)


def any_of(terms: Iterable[bytes | Query]) -> bytes | Query:
    """Return the simplified disjunction of the terms."""
    terms = frozenset(terms)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else Query(False, terms)


def _query_from_sequence(nodes: Iterable[tuple]) -> bytes | Query:
    """Build a query, concatenating adjacent nodes' string sets up to the size limit so trigrams span nodes."""
    required, current_strings = [], {b""}
    for node in nodes:
        node_strings = _spellings(*node)
        if node_strings is None:
            required += [
                _query_from_strings(current_strings),
                _query_from_inexact_node(*node),
            ]
            current_strings = {b""}
        elif concatenated := _concat_string_sets([current_strings, node_strings]):
            current_strings = concatenated
        else:
            required.append(_query_from_strings(current_strings))
            current_strings = node_strings
    return all_of([*required, _query_from_strings(current_strings)])


def _query_from_strings(strings: set[bytes]) -> bytes | Query:
    return any_of(
        all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _query_from_inexact_node(opcode: int, args: object) -> bytes | Query:
    match opcode, args:
        case syntax.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _query_from_sequence(inner)
        case syntax.BRANCH, (_, branches):
            return any_of(map(_query_from_sequence, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            inner,
        ):
            return _query_from_sequence(list(inner) * min(min_repeats, 3))
    return MATCH_ALL


def _spellings(opcode: int, args: object) -> set[bytes] | None:
    """Return all strings that a node can match, or None if the set is too large or unknown."""
    match opcode, args:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (first, last) if last - first < _MAX_EXACT_STRINGS:
            return _union_string_sets(
                _spellings(syntax.LITERAL, code) for code in range(first, last + 1)
            )
        case syntax.IN, members:
            return _union_string_sets(_spellings(*member) for member in members)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
        case syntax.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _expand_sequence(inner)
        case syntax.BRANCH, (_, branches):
            return _union_string_sets(map(_expand_sequence, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            max_repeats,
            inner,
        ) if (
            max_repeats <= 3
        ):
            return _union_string_sets(
                _expand_sequence(list(inner) * n)
                for n in range(min_repeats, max_repeats + 1)
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
    return _concat_string_sets(_spellings(*node) for node in nodes)


def _concat_string_sets(string_sets: Iterable[set[bytes] | None]) -> set[bytes] | None:
    strings = {b""}
    for suffixes in string_sets:
        if suffixes is None or len(strings) * len(suffixes) > _MAX_EXACT_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return strings


def _union_string_sets(string_sets: Iterable[set[bytes] | None]) -> set[bytes] | None:
    string_sets = list(string_sets)
    if None in string_sets:
        return None
    strings = set().union(*string_sets)
    return strings if len(strings) <= _MAX_EXACT_STRINGS else None
