"""A double-array trie (Aoe, 1989) with key matching vectorised across all positions of a text."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

NO_VALUE = -1


class DoubleArrayTrie:
    """Maps non-empty byte strings to integers.

    The root is state 0. State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\x01") + bytearray(512)
        first_free = 1
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Slots below 256 are unreachable for most bytes, so skip them to avoid wasteful rescans.
            first_free = occupied.find(0, max(first_free, 256))
            bases[state] = base = _find_free_base(occupied, first_free, list(children))
            for byte, group in children.items():
                occupied[base + byte], parents[base + byte] = 1, state
                queue.append((base + byte, depth + 1, group))
            occupied.extend(bytes(max(base + 768 - len(occupied), 0)))

        self.base = _to_dense_array(bases, len(occupied), 0)
        self.check = _to_dense_array(parents, len(occupied), NO_VALUE)
        self.value = _to_dense_array(values, len(occupied), NO_VALUE)

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and value of every key that matches at an offset in ``starts``.

        ``data`` must end with a sentinel byte that does not occur in any key.
        """
        results = [np.empty((3, 0), np.int64)]
        states, depth = np.zeros(len(starts), np.int64), 0
        while len(starts):
            next_states = self.base[states] + data[starts + depth]
            active_idx = np.flatnonzero(self.check[next_states] == states)
            starts = starts[active_idx]
            states = next_states[active_idx]
            depth = depth + 1
            values = self.value[states]
            match_idx = np.flatnonzero(values != NO_VALUE)
            results.append(
                [starts[match_idx], starts[match_idx] + depth, values[match_idx]]
            )
        return tuple(np.hstack(results))


def _find_free_base(occupied: bytearray, slot: int, labels: list[int]) -> int:
    """Return the first base at which every label's slot is free, starting with the lowest label at ``slot``."""
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
