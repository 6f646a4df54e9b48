"""Levenshtein automata over a lexicon trie, compiled to one transition table.

The table reads a word character by character and ends in a state that names
the lexicon term the word starts with, or the term the whole word differs from
by one edit. All words of a text advance together, one character per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

END = 0  # character class of everything that is not part of a word
OTHER = 1  # letters and digits that no term contains
DEAD = 0


@dataclass
class Node:
    """One trie node; ``term`` is the index of the term that ends here."""

    children: dict[int, int] = field(default_factory=dict)
    term: int = -1


@dataclass(frozen=True)
class WordAutomaton:
    """``classes`` maps a code point to its character class, ``moves[state, class]`` is the next state.

    States 1 to 2n are final for n terms: state 1 + t for a word that starts with
    term t, state 1 + n + t for a whole word one edit away from it.
    """

    classes: np.ndarray
    moves: np.ndarray
    terms: int
    start: int

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """(position in the text, term, edits) of every word that matches, in text order."""
        # The one letter that becomes two in lower case would shift all positions after it.
        lowered = text.replace("\u0130", "i").lower()
        points = np.frombuffer(lowered.encode("utf-32-le", "replace"), dtype=np.uint32)
        kinds = np.append(self.classes[np.minimum(points, len(self.classes) - 1)], np.uint8(END))
        inside = kinds != END
        begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        places, states = begins, np.full(len(begins), self.start, dtype=np.int32)
        found: list[tuple[int, int, int]] = []
        step = 0
        while len(places):
            # No live state survives END, so no word reads beyond its own end.
            states = self.moves[states, kinds[places + step]]
            step += 1
            final = (states >= 1) & (states <= 2 * self.terms)
            for place, state in zip(places[final].tolist(), states[final].tolist()):
                found.append((place, (state - 1) % self.terms, (state - 1) // self.terms))
            live = states > 2 * self.terms
            places, states = places[live], states[live]
        return sorted(found)


def word_automaton(terms: Sequence[str], min_fuzzy: int = 5) -> WordAutomaton:
    """Compile the terms; those of ``min_fuzzy`` characters or more also match with one edit.

    Edits are one character replaced, added or left out. The first term that a
    word starts with wins, the longest word form of it being irrelevant.
    """
    alphabet = {c: k + 2 for k, c in enumerate(sorted({c for t in terms for c in t}))}
    classes = np.zeros(0x10001, dtype=np.uint8)
    for point in range(0x10000):
        if chr(point).isalnum():
            classes[point] = alphabet.get(chr(point), OTHER)
    trie = [Node()]
    for index, term in enumerate(terms):
        at = 0
        for c in term:
            if alphabet[c] not in trie[at].children:
                trie.append(Node())
                trie[at].children[alphabet[c]] = len(trie) - 1
            at = trie[at].children[alphabet[c]]
        trie[at].term = index

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the states reached by leaving a character of the term out."""
        full = set(states)
        for node, edits in states:
            if edits == 0:
                full.update((child, 1) for child in trie[node].children.values())
        return frozenset(s for s in full if s[1] == 0 or (s[0], 0) not in full)

    def after(states: frozenset[tuple[int, int]], kind: int) -> int | frozenset[tuple[int, int]]:
        if kind == END:
            near = [trie[n].term for n, _ in states if trie[n].term >= 0 and len(terms[trie[n].term]) >= min_fuzzy]
            return 1 + len(terms) + min(near) if near else DEAD
        moved: set[tuple[int, int]] = set()
        for node, edits in states:
            if kind in trie[node].children:
                child = trie[node].children[kind]
                if edits == 0 and trie[child].term >= 0:
                    return 1 + trie[child].term
                moved.add((child, edits))
            if edits == 0:
                moved.add((node, 1))
                moved.update((child, 1) for child in trie[node].children.values())
        return closed(moved) if moved else DEAD

    first = 1 + 2 * len(terms)
    begin = closed({(0, 0)})
    numbers, queue, rows = {begin: first}, [begin], []
    for states in queue:
        row = []
        for kind in range(len(alphabet) + 2):
            target = after(states, kind)
            if isinstance(target, frozenset):
                if target not in numbers:
                    numbers[target] = first + len(queue)
                    queue.append(target)
                target = numbers[target]
            row.append(target)
        rows.append(row)
    moves = np.zeros((first + len(rows), len(alphabet) + 2), dtype=np.int32)
    moves[first:] = rows
    return WordAutomaton(classes, moves, len(terms), first)
