"""Compile multiple regular expressions into a single minimal DFA over bytes."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Safe delimiter between texts: this byte never occurs in UTF-8 and no pattern matches it.
BARRIER = b"\xff"

_LANE_BYTES = 512
_TOKEN = re.compile(
    r"\(\?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x\w\w|\\.|\{\d*,?\d*\}|.", re.DOTALL
)
_COUNTED_QUANTIFIER = re.compile(r"\{(?=[\d,])(\d*)(,?)(\d*)\}")
_UNSUPPORTED = re.compile(r"[?*+^$]|\\[bBAZ0-9]")
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA where state ``s`` moves to ``transitions[s, classes[b]]`` on byte ``b``.

    ``accepts[s, p]`` is true if ``s`` is an accepting state for pattern ``p``. ``dead`` is the
    state from which no accepting state is reachable, or -1 if there is none.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    @classmethod
    def matching(cls, patterns: Sequence[re.Pattern]) -> Automaton:
        """Build an anchored forward DFA that accepts at the end of each match."""
        nfa = _NFA(patterns)
        return _minimise_dfa(*nfa.determinised(nfa.entries, nfa.exits, restart=False))

    @classmethod
    def finding_starts(cls, patterns: Sequence[re.Pattern]) -> Automaton:
        """Build an unanchored reverse DFA that accepts at the start of each match."""
        nfa = _NFA(patterns, backwards=True)
        return _minimise_dfa(*nfa.determinised(nfa.exits, nfa.entries, restart=True))

    def states_along(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes for a vectorised scan, each running speculatively from the
        start state. Each lane is then corrected from its first byte until it converges with the
        speculative states, which usually happens immediately.
        """
        symbols = np.pad(self.classes[data], (0, -len(data) % _LANE_BYTES))
        steps = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        speculative_states = np.empty(steps.shape, np.int32)
        current = np.full(steps.shape[1], self.start, np.int32)
        for step, column in enumerate(steps):
            speculative_states[step] = current = self.transitions[current, column]
        states = speculative_states.T.flatten()[: len(data)]
        table, state_view, symbol_view = map(
            memoryview, (self.transitions, states, symbols)
        )
        for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while pos < len(data) and state_view[pos] != (
                state := table[state_view[pos - 1], symbol_view[pos]]
            ):
                state_view[pos] = state
                pos += 1
        return states

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end of the first pattern's longest match at ``start``, or ``start`` if none."""
        table, classes, accepts = map(
            memoryview, (self.transitions, self.classes, self.accepts)
        )
        state, end = self.start, start
        for pos in range(start, len(data)):
            state = table[state, classes[data[pos]]]
            if state == self.dead:
                break
            if accepts[state, 0]:
                end = pos + 1
        return end


class _NFA:
    """An NFA built from regular expressions using Thompson's construction.

    Patterns must be ASCII and may use character classes, groups, ``|`` and greedy quantifiers.
    """

    def __init__(self, patterns: Sequence[re.Pattern], backwards: bool = False) -> None:
        self._backwards = backwards
        self._size = 0
        self._free: dict[int, list[int]] = defaultdict(list)
        self._reading: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._byte_sets: dict[tuple[str, int], int] = {}
        self.entries = [self._node() for _ in patterns]
        self.exits = []
        for entry, pattern in zip(self.entries, patterns):
            tokens = deque(_TOKEN.findall(pattern.pattern))
            self.exits.append(
                self._choice(tokens, entry, pattern.flags & (re.I | re.S))
            )

    def determinised(
        self, start_nodes: list[int], accept_nodes: list[int], restart: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build DFA tables by subset construction. With ``restart``, matches may start anywhere."""
        membership = np.zeros((256, len(self._byte_sets) + 1), bool)
        for (atom, flags), byte_set_id in self._byte_sets.items():
            matched = re.findall(atom.encode("ascii"), bytes(range(BARRIER[0])), flags)
            membership[list(b"".join(matched)), byte_set_id] = True
        class_masks, classes = np.unique(membership, axis=0, return_inverse=True)
        subsets = [self._closure(start_nodes)]
        state_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            edges = [edge for node in subset for edge in self._reading[node]]
            transitions.append([])
            for mask in class_masks.tolist():
                next_subset = self._closure(
                    [node for byte_set, node in edges if mask[byte_set]]
                )
                next_subset |= subsets[0] if restart else frozenset()
                if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                    subsets.append(next_subset)
                transitions[-1].append(state_ids[next_subset])
        accepts = np.array(
            [[node in subset for node in accept_nodes] for subset in subsets], bool
        )
        return classes.ravel().astype(np.uint8), np.array(transitions), accepts

    def _choice(self, tokens: deque[str], entry: int, flags: int) -> int:
        end, node = self._node(), entry
        while tokens:
            if tokens[0] == "|":
                tokens.popleft()
                self._link(node, end)
                node = entry
            else:
                node = self._repeat(
                    _consume_atom(tokens), *_consume_quantifier(tokens), node, flags
                )
        return self._link(node, end)

    def _repeat(
        self,
        atom: list[str],
        min_count: int,
        max_count: int | None,
        node: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            node = self._atom(atom, node, flags)
        if max_count is None:
            loop = self._link(node, self._node())
            self._link(self._atom(atom, loop, flags), loop)
            return self._link(loop, self._node())
        for _ in range(max_count - min_count):
            node = self._link(node, self._atom(atom, node, flags))
        return node

    def _atom(self, atom: list[str], node: int, flags: int) -> int:
        if len(atom) > 1:
            return self._choice(deque(atom[1:-1]), node, flags)
        if _UNSUPPORTED.fullmatch(atom[0]) or not atom[0].isascii():
            raise ValueError(
                f"{atom[0]!r} cannot be compiled into a byte automaton here"
            )
        byte_set = self._byte_sets.setdefault((atom[0], flags), len(self._byte_sets))
        return self._link(node, self._node(), byte_set)

    def _node(self) -> int:
        self._size += 1
        return self._size

    def _link(self, source: int, target: int, byte_set: int | None = None) -> int:
        tail, head = (target, source) if self._backwards else (source, target)
        if byte_set is None:
            self._free[tail].append(head)
        else:
            self._reading[tail].append((byte_set, head))
        return target

    def _closure(self, nodes: list[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self._free[node]
        return frozenset(visited)


def _consume_atom(tokens: deque[str]) -> list[str]:
    """Consume a single token or an entire group, including its parentheses."""
    atom, depth = [], 0
    while depth or not atom:
        atom.append(tokens.popleft())
        depth += atom[-1].startswith("(") - (atom[-1] == ")")
    return atom


def _consume_quantifier(tokens: deque[str]) -> tuple[int, int | None]:
    """Consume an optional quantifier and return the preceding atom's min and max repeat counts."""
    match = tokens and _COUNTED_QUANTIFIER.fullmatch(
        _QUANTIFIER_SHORTHANDS.get(tokens[0], tokens[0])
    )
    if not match:
        return 1, 1
    tokens.popleft()
    min_count, comma, max_count = match.groups()
    return int(min_count or 0), (
        None if comma and not max_count else int(max_count or min_count)
    )


def _minimise_dfa(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    groups = np.zeros(len(transitions), np.int32)
    num_groups = 0
    while True:
        signatures = np.column_stack([groups, accepts, groups[transitions]])
        _, representatives, inverse = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        groups = inverse.ravel().astype(np.int32)
        if len(representatives) == num_groups:
            break
        num_groups = len(representatives)
    transitions = groups[transitions[representatives]]
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(num_groups)[:, None]).all(
        axis=1
    ) & ~accepts.any(axis=1)
    dead_state = int(is_dead.argmax()) if is_dead.any() else -1
    return Automaton(classes, transitions, accepts, int(groups[0]), dead_state)
