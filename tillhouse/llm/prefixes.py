"""Prefix-filter signatures from token combinations (after Wang, Xiao, Qin et al., SIGMOD 2016).

Tokens are processed rarest first. A rare token is a signature by itself. Frequent tokens are
indexed only in pairs or triples, which are much more selective. To limit the combinations, each
frequency class is hashed into groups, roughly one per allowed mismatch, and tokens are combined
only within a group.

Two sets with no common signature share fewer than k tokens in every group of arity k, so each
additional token in such a group counts as a mismatch. The prefix is extended until the mismatches
exceed what the threshold allows. This guarantees that two similar sets share a signature.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

from tillhouse.llm.shingles import TOKEN_BITS

# Tokens in at least 2**4 sets are indexed in pairs, and those in at least 2**10 sets in triples.
MIN_PAIR_TOKEN = 4 << TOKEN_BITS
MIN_TRIPLE_TOKEN = 10 << TOKEN_BITS


def compute_signatures(
    tokens: Sequence[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Compute the signatures of a set of `size` tokens, given its shared `tokens` in rank order.

    Each signature maps to the number of tokens missing from another set if it is their first
    common signature. A pair matches under the group count of its smaller set, so signatures are
    generated for the group count of every smaller set that could match.
    """
    min_groups, max_groups = (
        _group_count(n, threshold) for n in (ceil(threshold * size), size)
    )
    powers_of_two = (1 << exponent for exponent in range(max_groups.bit_length()))
    signatures: dict[int, int] = {}
    for num_groups in (count for count in (0, *powers_of_two) if count >= min_groups):
        for signature, mismatches in _prefix_signatures(
            tokens, size, threshold, num_groups
        ):
            signatures[signature] = min(
                mismatches, signatures.get(signature, mismatches)
            )
    return signatures


def _group_count(size: int, threshold: Fraction) -> int:
    """Return a power-of-two group count for which the required overlap guarantees a combination.

    A pair group can hold one token, and a triple group two, without producing a combination.
    Returns 0 if the set is too small.
    """
    min_overlap = ceil(threshold * size)
    limit = min(size - min_overlap + 1, (min_overlap - 1) // 3)
    return 1 << limit.bit_length() >> 1


def _prefix_signatures(
    tokens: Sequence[int], size: int, threshold: Fraction, num_groups: int
) -> Iterator[tuple[int, int]]:
    mismatches = size - len(tokens)
    max_mismatches = size - ceil(threshold * size)
    tokens_by_group = defaultdict(list)
    for token in tokens:
        if mismatches > max_mismatches:
            return
        if token < MIN_PAIR_TOKEN or not num_groups:
            yield token, mismatches
            mismatches += 1
            continue
        num_other_tokens = 1 if token < MIN_TRIPLE_TOKEN else 2
        group_tokens = tokens_by_group[num_other_tokens, token % num_groups]
        for other_tokens in combinations(group_tokens, num_other_tokens):
            yield (token + sum(other_tokens)) % (1 << 63), mismatches
        mismatches += len(group_tokens) >= num_other_tokens
        group_tokens.append(token)
