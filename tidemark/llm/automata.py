"""Probabilistic automata learned from example strings by merging states.

The examples form a prefix tree that counts how often each state is passed, left by
each character, and an end.  Two states are compatible if these shares differ no more
than chance allows, there and in all states reached from both alike.  Compatible
states become one, breadth first, so that what remains is a small automaton that
describes the format of the examples and gives new strings a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class State:
    """How often a state was reached and was the last, and the next state by character."""

    passed: int = 0
    ended: int = 0
    next: dict[str, int] = field(default_factory=dict)
    taken: dict[str, int] = field(default_factory=dict)


class Automaton:
    """An automaton over single characters; state 0 is the start.

    ``alpha`` is the chance of telling two states with equal shares apart.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.spread = math.sqrt(0.5 * math.log(2 / alpha))
        self.states = [State()]
        for example in examples:
            self.add(example)
        self.merge_states()
        # What a state has never seen gets the share of one example in the whole.
        self.characters = len({c for s in self.states for c in s.taken}) + 1

    def add(self, example: str) -> None:
        state = self.states[0]
        for c in example:
            state.passed += 1
            state.taken[c] = state.taken.get(c, 0) + 1
            if c not in state.next:
                state.next[c] = len(self.states)
                self.states.append(State())
            state = self.states[state.next[c]]
        state.passed += 1
        state.ended += 1

    def differ(self, n1: int, all1: int, n2: int, all2: int) -> bool:
        return abs(n1 / all1 - n2 / all2) > self.spread * (all1**-0.5 + all2**-0.5)

    def compatible(self, first: int, second: int) -> bool:
        """Whether the states, and all that both lead to alike, have about the same shares."""
        left, seen = [(first, second)], set()
        while left:
            pair = left.pop()
            if pair in seen or pair[0] == pair[1]:
                continue
            seen.add(pair)
            a, b = self.states[pair[0]], self.states[pair[1]]
            if self.differ(a.ended, a.passed, b.ended, b.passed):
                return False
            for c in a.taken.keys() | b.taken.keys():
                if self.differ(a.taken.get(c, 0), a.passed, b.taken.get(c, 0), b.passed):
                    return False
                if c in a.next and c in b.next:
                    left.append((a.next[c], b.next[c]))
        return True

    def merge(self, into: int, other: int) -> None:
        """Add a state, and all below it, to another one."""
        left = [(into, other)]
        while left:
            a, b = (self.states[i] for i in left.pop())
            a.passed += b.passed
            a.ended += b.ended
            for c, n in b.taken.items():
                a.taken[c] = a.taken.get(c, 0) + n
                if c in a.next:
                    left.append((a.next[c], b.next[c]))
                else:
                    a.next[c] = b.next[c]

    def merge_states(self) -> None:
        """Keep the start and, one by one, the next states that are like none kept so far."""
        kept = [0]
        while step := self.first_open_step(kept):
            state, c = step
            child = self.states[state].next[c]
            same = next((k for k in kept if self.compatible(k, child)), None)
            if same is None:
                kept.append(child)
            else:
                # The tree below the child hangs on this one step.
                self.states[state].next[c] = same
                self.merge(same, child)
        names = {old: new for new, old in enumerate(kept)}
        self.states = [self.states[k] for k in kept]
        for state in self.states:
            state.next = {c: names[k] for c, k in state.next.items()}

    def first_open_step(self, kept: list[int]) -> tuple[int, str] | None:
        """The first step from a kept state to one that is not."""
        return next(((k, c) for k in kept for c, child in self.states[k].next.items() if child not in kept), None)

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of ``text``, never minus infinity."""
        total, state = 0.0, self.states[0]
        for c in text:
            total += math.log((state.taken.get(c, 0) + 1 / self.characters) / (state.passed + 1))
            state = self.states[state.next[c]] if c in state.next else state
        return total + math.log((state.ended + 1 / self.characters) / (state.passed + 1))
