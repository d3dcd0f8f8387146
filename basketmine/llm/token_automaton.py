"""Compile marked-up templates into a single word-level NFA and match it against text.

The markup follows the SPDX licence template syntax:

- ``<<beginOptional>>...<<endOptional>>`` marks an optional section, and may be nested.
- ``<<var;name="...";match="a|(the )?b c">>`` matches any expansion of a pattern built from
  alternation, groups and ``?`` quantifiers.
- ``<<var;name="...";match=".{0,8}">>`` matches that many arbitrary words, while ``.+``, ``.*`` and
  ``.{2,}`` have no upper bound.

All other text is mandatory and must match word for word. Case and ASCII punctuation are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from basketmine.llm.words import split_words

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r'var;.*\bmatch="(.*)"', re.DOTALL)
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d*)\}")
_CHOICE = re.compile(
    r"\((?P<group>[^()]*)\)(?P<is_optional>\??)|(?P<character>[^()])\?"
)
# Rewrites of regex constructs to simpler forms that are equivalent for word-level matching.
_SHORTHANDS = {
    r"\\\W": " ",
    r"\\s\*": " ?",
    r"\\s\+?": " ",
    r"\(\?:": "(",
    r"\.\*": ".{0,}",
    r"\.\+": ".{1,}",
}
_WILDCARD = b""

# Lowercases A-Z, keeps digits and non-ASCII bytes, and maps all other non-letters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Match(NamedTuple):
    """A template match over the 0-based word range from ``start`` (inclusive) to ``end`` (exclusive)."""

    template: int
    start: int
    end: int


class TokenAutomaton:
    """A nondeterministic finite automaton (NFA) that matches multiple templates in a single pass."""

    def __init__(self, templates: Sequence[str]):
        self.mandatory_words: list[list[bytes]] = []
        self._moves: list[dict[bytes, set[int]]] = [{}]
        self._skips: list[set[int]] = [set()]
        self._accepts = {
            self._compile(template): index for index, template in enumerate(templates)
        }
        # Prefilter: a text must contain all mandatory words of some template. Index each set by its longest word.
        self._vocabulary = set(chain.from_iterable(self.mandatory_words))
        self._needs: dict[bytes, list[set[bytes]]] = {}
        for words in self.mandatory_words:
            self._needs.setdefault(max(words, key=len), []).append(set(words))
        self._first_moves: dict[bytes, set[int]] = {}
        for transitions in self._moves:
            transitions.update(
                {word: self._closure(targets) for word, targets in transitions.items()}
            )
        for state in self._closure({0}):
            for word, targets in self._moves[state].items():
                self._first_moves.setdefault(word, set()).update(targets)

    def search(self, text: bytes) -> tuple[int, list[Match]]:
        """Return the text's word count and the longest match for each template and start position."""
        normalized, n_words, seen = text.translate(_NORMALIZATION_TABLE), 0, set()
        for words in split_words(normalized):
            n_words += len(words)
            seen |= self._vocabulary.intersection(words)
        is_candidate = any(
            mandatory <= seen
            for word in seen
            for mandatory in self._needs.get(word, ())
        )
        matches = (
            self._run(chain.from_iterable(split_words(normalized)))
            if is_candidate
            else []
        )
        return n_words, sorted({match[:2]: match for match in matches}.values())

    def _run(self, words: Iterable[bytes]) -> Iterator[Match]:
        """Simulate the NFA and yield matches. When paths reach the same state, keep the earliest start."""
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if (
                not active
                and word not in self._first_moves
                and _WILDCARD not in self._first_moves
            ):
                continue
            paths = [
                *((self._moves[state], start) for state, start in active.items()),
                (self._first_moves, position),
            ]
            active = {}
            for transitions, start in paths:
                for target in chain(
                    transitions.get(word, ()), transitions.get(_WILDCARD, ())
                ):
                    active.setdefault(target, start)
            for state in active.keys() & self._accepts.keys():
                yield Match(self._accepts[state], active[state], position + 1)

    def _compile(self, template: str) -> int:
        """Add a template to the NFA and return its accepting state."""
        state, optional_stack, mandatory = self._join([0]), [], []
        for index, part in enumerate(_MARKUP.split(template)):
            if index % 2 == 0:
                mandatory += [] if optional_stack else _tokenize(part)
                state = self._chain(state, _tokenize(part))[-1]
            elif part.partition(";")[0] == "beginOptional":
                optional_stack.append(state)
            elif part == "endOptional" and optional_stack:
                state = self._join([optional_stack.pop(), state])
            elif variable := _VARIABLE.fullmatch(part):
                state = self._join(
                    [
                        self._replacement(state, variant)
                        for variant in _expand_pattern(variable[1])
                    ]
                )
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or not mandatory:
            raise ValueError(
                f"a template needs mandatory wording, and an end to each optional region: {template!r}"
            )
        self.mandatory_words.append(mandatory)
        return state

    def _replacement(self, state: int, variant: str) -> int:
        """Add one variant of a replaceable region and return its end state."""
        if wildcard := _ANY_WORDS.search(variant):
            state = self._replacement(state, variant[: wildcard.start()])
            state = self._any_words(
                state, int(wildcard[1]), int(wildcard[2]) if wildcard[2] else None
            )
            return self._replacement(state, variant[wildcard.end() :])
        if re.search(r"[\\()\[\]{}*+?]", variant):
            raise ValueError(
                f"a replaceable region takes alternatives, groups, ? and ranges of words: {variant!r}"
            )
        return self._chain(state, _tokenize(variant))[-1]

    def _any_words(self, state: int, min_words: int, max_words: int | None) -> int:
        """Add a sequence of wildcard transitions and return its end state."""
        # Matches are unanchored, so extra wildcards before the first mandatory word accept no additional texts.
        if state in self._closure({0}):
            max_words = min_words
        if max_words is not None:
            return self._join(self._chain(state, [_WILDCARD] * max_words)[min_words:])
        loop_state = self._join(self._chain(state, [_WILDCARD] * min_words)[-1:])
        self._moves[loop_state][_WILDCARD] = {loop_state}
        return self._join([loop_state])

    def _chain(self, state: int, words: Sequence[bytes]) -> list[int]:
        states = [state]
        for word in words:
            states.append(self._join([]))
            self._moves[states[-2]].setdefault(word, set()).add(states[-1])
        return states

    def _join(self, sources: Sequence[int]) -> int:
        """Add and return a new state with an epsilon transition from each source state."""
        self._moves.append({})
        self._skips.append(set())
        for source in sources:
            self._skips[source].add(len(self._moves) - 1)
        return len(self._moves) - 1

    def _closure(self, states: set[int]) -> set[int]:
        return states.union(*(self._closure(self._skips[state]) for state in states))


def _expand_pattern(pattern: str) -> list[str]:
    """Expand a pattern's alternations, groups and ``?`` quantifiers into all variants, innermost first."""
    for shorthand, replacement in _SHORTHANDS.items():
        pattern = re.sub(shorthand, replacement, pattern)
    if not (choice := _CHOICE.search(pattern)):
        return pattern.split("|")
    options = (
        [choice["character"], ""] if choice["character"] else choice["group"].split("|")
    )
    options += [""] if choice["is_optional"] else []
    prefix = pattern[: choice.start()]
    suffix = pattern[choice.end() :]
    return sorted(
        {
            variant
            for option in options
            for variant in _expand_pattern(prefix + option + suffix)
        }
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()
