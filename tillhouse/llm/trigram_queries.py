"""Boolean trigram queries that every text matching a regular expression must satisfy (Cox, 2012).

Trigrams are lowercase ASCII, so one index serves patterns of either case. Unsupported constructs
add no constraints, which can produce extra candidates but never miss a match.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from typing import TypeVar

T = TypeVar("T")

_MAX_LITERALS = 16
_MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of terms, each a trigram or a nested query."""

    combine: Callable
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        nested = (
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        )
        return set().union(*nested)

    def evaluate(self, contains: Callable[[str], T]) -> T:
        """Evaluate the query with a trigram membership predicate that returns booleans or columns."""
        results = (
            t.evaluate(contains) if isinstance(t, TrigramQuery) else contains(t)
            for t in self.terms
        )
        return reduce(self.combine, results)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build the query for a Java regex, or return None if no trigram is known to be required."""
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            tree = syntax.parse(pattern.encode())
    except (re.error, FutureWarning):
        return None
    return None if _has_nested_class(tree) else _sequence_query(tree)


def _and_query(queries: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    terms = frozenset(query for query in queries if query)
    return TrigramQuery(and_, terms) if terms else None


def _or_query(queries: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    terms = frozenset(queries)
    return None if None in terms else TrigramQuery(or_, terms)


def _literals_query(literals: set[str]) -> TrigramQuery | None:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _sequence_query(sequence: Iterable[tuple]) -> TrigramQuery | None:
    """Expand runs of simple nodes into literals, and AND their queries with those of other nodes."""
    clauses, prefixes = [], {""}
    for node in _flatten_nodes(sequence):
        literals = _expand_literals([node])
        if literals and len(prefixes) * len(literals) <= _MAX_LITERALS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
            continue
        clauses.append(_literals_query(prefixes))
        prefixes = literals or {""}
        if not literals and node[0] is syntax.BRANCH:
            clauses.append(_or_query(map(_sequence_query, node[1][1])))
    return _and_query([*clauses, _literals_query(prefixes)])


def _flatten_nodes(sequence: Iterable[tuple]) -> Iterator[tuple]:
    """Inline groups and unroll each repeat into its first required copies and a remainder node."""
    for kind, value in sequence:
        if kind is syntax.SUBPATTERN:
            yield from _flatten_nodes(value[-1])
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_count, max_count, body = value
            copies = min(min_count, 3)
            for _ in range(copies):
                yield from _flatten_nodes(body)
            if max_count > copies:
                yield (
                    (syntax.BRANCH, (None, [body, []]))
                    if max_count == 1
                    else (kind, value)
                )
        else:
            yield kind, value


def _has_nested_class(tree: object) -> bool:
    """Detect nested classes: `[a[bc]]` is one class in Java, but a class and a bracket in Python."""
    if not isinstance(tree, (list, tuple, syntax.SubPattern)):
        return False
    if len(tree) == 2 and tree[0] is syntax.IN:
        return (syntax.LITERAL, ord("[")) in tree[1]
    return any(map(_has_nested_class, tree))


def _expand_literals(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all strings the nodes can match if they are few and printable ASCII, otherwise None."""
    literals = {""}
    for kind, value in _flatten_nodes(sequence):
        if kind is syntax.LITERAL and 0x20 <= value < 0x7F:
            options = [{chr(value).lower()}]
        elif kind is syntax.IN and len(value) <= _MAX_CHAR_CLASS_SIZE:
            options = [_expand_literals([member]) for member in value]
        elif kind is syntax.BRANCH:
            options = [_expand_literals(branch) for branch in value[1]]
        elif kind is syntax.AT:
            continue
        else:
            return None
        if None in options:
            return None
        literals = {
            prefix + suffix for prefix in literals for suffix in set().union(*options)
        }
        if len(literals) > _MAX_LITERALS:
            return None
    return literals
