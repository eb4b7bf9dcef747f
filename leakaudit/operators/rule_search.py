"""Searching a text with very many patterns.

Most patterns cannot match without some fixed text, such as ``AKIA`` or ``PRIVATE KEY-----``. One pass over a
text looks for these pieces of all patterns at once, and only patterns whose pieces all occur are then run.
"""

from __future__ import annotations

import re
import sys
import warnings
from collections.abc import Iterable, Iterator
from re import _parser as syntax

import ahocorasick
import regex
from pyspark import cloudpickle

# the code below runs in tasks: it travels with them, so executors need no copy of this module
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 3  # shorter pieces occur in too many texts to be worth reporting each time
Pieces = list[frozenset[str]]


def rarest(pieces: Pieces) -> frozenset[str]:
    return max(pieces, key=lambda choices: min(map(len, choices)))


def pieces_of(tokens: Iterable) -> Pieces:
    """What a parsed pattern needs: of each set, at least one member occurs in every match."""
    found, run = [], ""
    for kind, detail in [*tokens, (None, None)]:
        name = str(kind)
        if name == "LITERAL" and detail < 128:
            run += chr(detail).lower()
            continue
        if run:
            found.append(frozenset([run]))
            run = ""
        if name == "SUBPATTERN":
            found += pieces_of(detail[-1])
        elif name.endswith("_REPEAT") and detail[0] > 0:
            found += pieces_of(detail[2])
        elif name == "BRANCH":
            branches = [pieces_of(branch) for branch in detail[1]]
            if all(branches):
                found.append(frozenset().union(*map(rarest, branches)))
    return found


def needed_pieces(pattern: str) -> Pieces:
    """The lower-case pieces that a text must hold for the pattern to match; none where that is unknown.

    Patterns with syntax that only the searching engine knows (fuzzy counts, character classes by name) are
    among the unknown ones, and are run on every text."""
    if re.search(r"\{[^}]*[a-z<]", pattern):
        return []
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("error")
            return pieces_of(syntax.parse(pattern))
    except (re.error, Warning, OverflowError, RecursionError):
        return []


class RuleSearch:
    """All matches of (rule, pattern) pairs in texts. Patterns are compiled when a text first needs them."""

    def __init__(self, patterns: list[tuple[str, str]]):
        self.patterns = patterns
        self.needs = [needed_pieces(pattern) for _, pattern in patterns]
        self.compiled: dict[int, regex.Pattern] = {}
        self.always, by_piece = [], {}
        for i, needs in enumerate(self.needs):
            choices = rarest(needs) if needs else frozenset([""])
            if min(map(len, choices)) < SHORTEST:
                self.always.append(i)
            else:
                for piece in choices:
                    by_piece.setdefault(piece, []).append(i)
        self.automaton = ahocorasick.Automaton()
        for piece, rules in by_piece.items():
            self.automaton.add_word(piece, rules)
        self.automaton.make_automaton()

    def candidates(self, text: str) -> Iterator[int]:
        lowered = text.lower()
        hit = set(self.always)
        if len(self.automaton):
            for _, rules in self.automaton.iter(lowered):
                hit.update(rules)
        return (i for i in sorted(hit) if all(any(p in lowered for p in choices) for choices in self.needs[i]))

    def matches(self, text: str) -> Iterator[tuple[str, regex.Match]]:
        for i in self.candidates(text):
            rule, pattern = self.patterns[i]
            if i not in self.compiled:
                self.compiled[i] = regex.compile(pattern, regex.ASCII)
            for match in self.compiled[i].finditer(text):
                yield rule, match
