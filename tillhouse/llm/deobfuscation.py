"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each character in a possibly obfuscated span has several candidate decodings: itself, a lookalike
letter, or a deletion. The candidates form a lattice. The Viterbi algorithm finds the path that
minimizes the obfuscation cost plus the cost of the resulting words under a character model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

from tillhouse.llm.batches import strings_to_numpy
from tillhouse.llm.character_model import BOUNDARY, WORD_START, CharacterModel

# Digits and symbols, mapped to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted between letters: spaces, punctuation, soft hyphens and zero-width characters.
SEPARATORS = " .-_*\u00ad\u200b\u200c\u200d"

# Negative log probability of each obfuscation. A doubled letter is rarely obfuscation, and a digit
# or symbol among letters is more likely to be a substitution than a literal.
_LOOKALIKE_COST = 2.0
_STRAY_SYMBOL_COST = 4.0
_SPACED_OUT_COST = 0.3
_BROKEN_WORD_COST = 5.0
_ELONGATION_COST = 0.5
_DOUBLING_COST = 9.0

_LETTER = r"[^\W\d_]"
_LOOKALIKE_CHARS = re.escape("".join(LOOKALIKES))
_TOKEN_CHAR = rf"[\w{_LOOKALIKE_CHARS}]"
_INWORD_SEPARATOR = f"[{re.escape(SEPARATORS.strip())}]"
_LETTER_OR_LOOKALIKE = rf"(?:{_LETTER}|[{_LOOKALIKE_CHARS}])"
_OBFUSCATION_PATTERN = re.compile(
    rf"""(?<!{_TOKEN_CHAR}) (?:
        {_LETTER_OR_LOOKALIKE} (?: [{re.escape(SEPARATORS)}]{{1,3}} {_LETTER_OR_LOOKALIKE} (?![^\W_]) ){{2,}}
      | (?= (?: ({_LETTER}) (?!\1) )*+ (?: {_TOKEN_CHAR} (?<!!) | [!]+\w | {_INWORD_SEPARATOR}\w ) )
        {_TOKEN_CHAR}+ (?: {_INWORD_SEPARATOR} {_TOKEN_CHAR}+ )* (?<!!)
    )""",
    re.VERBOSE,
)

DecodingCandidate = tuple[
    str, str, float
]  # Output text, character model symbol, and cost.


class Deobfuscator:
    """Deobfuscates text, caching the results for up to `max_cache_size` short spans."""

    def __init__(self, model: CharacterModel, max_cache_size: int = 150_000) -> None:
        self._model = model
        self._limit = max_cache_size
        self._known: dict[str, str] = {}

    def restore(self, text: str) -> str:
        """Replace possibly obfuscated spans with their likeliest decoding; keep the rest as is."""
        return _OBFUSCATION_PATTERN.sub(self._replacement, text)

    def restore_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.restore, strings_to_numpy(texts)), pa.string(), size=len(texts)
        )

    def _replacement(self, match: re.Match) -> str:
        span = match[0]
        restored = self._known.get(span)
        if restored is None:
            restored = self.decode(span) if any(map(str.isalpha, span)) else span
            if len(self._known) < self._limit and len(span) <= 32:
                self._known[span] = restored
        return restored

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span, keeping only the best path per context."""
        ngram_cost = self._model.cost
        paths: dict[str, tuple[float, tuple]] = {WORD_START: (0.0, ())}
        for candidates in build_lattice(span):
            is_ambiguous = len(candidates) > 1 or len(paths) > 1
            next_paths: dict[str, tuple[float, tuple]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for output, symbol, obfuscation_cost in candidates:
                    cost = path_cost + obfuscation_cost
                    next_context = context
                    if symbol and (symbol != BOUNDARY or context != WORD_START):
                        ngram = context + symbol
                        next_context = WORD_START if symbol == BOUNDARY else ngram[1:]
                        if is_ambiguous:
                            cost += ngram_cost(ngram)
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (output, backpointer)
            paths = next_paths

        outputs, (_, backpointer) = [], paths[WORD_START]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))


def build_lattice(span: str) -> Iterator[list[DecodingCandidate]]:
    """Yield the candidate decodings of each character, followed by an end-of-word boundary."""
    previous = ""
    is_spaced_out = 3 * sum(map(SEPARATORS.__contains__, span)) > len(span)
    for i, char in enumerate(span):
        if char.isalpha():
            candidates = [(char, char.lower()[0], 0.0)]
        elif char in LOOKALIKES:
            candidates = [
                (char, BOUNDARY, 0.0 if char == previous else _STRAY_SYMBOL_COST)
            ]
            candidates += [
                (letter, letter, _LOOKALIKE_COST) for letter in LOOKALIKES[char]
            ]
        else:
            candidates = [(char, BOUNDARY, 0.0)]
        if char in SEPARATORS:
            candidates.append(
                ("", "", _SPACED_OUT_COST if is_spaced_out else _BROKEN_WORD_COST)
            )
        elif char == previous:
            is_elongated = char * 3 in span[max(i - 2, 0) : i + 2]
            candidates.append(
                ("", "", _ELONGATION_COST if is_elongated else _DOUBLING_COST)
            )
        previous = char
        yield candidates
    yield [("", BOUNDARY, 0.0)]
