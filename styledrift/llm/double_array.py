"""A static double-array trie (Aoe) for byte strings. Each transition costs two array reads."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
ABSENT = -1


class DoubleArrayTrie(NamedTuple):
    """State ``s`` has a child ``t = base[s] + byte`` if ``check[t] == s``. ``value[t]`` is set for terminal states."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        bases, checks, values = {}, {}, {}
        occupied = bytearray(b"\1" * 256 + bytes(512))
        # Start positions for the free-slot search: a single child fits any gap, while multiple children need a
        # sparser region.
        cursors = {True: 256, False: 256}
        stack = [(ROOT, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, key=lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, has_single_child = min(children), len(children) == 1
            slot = occupied.find(0, cursors[has_single_child])
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            cursors[has_single_child], bases[state] = slot, slot - min_byte
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], checks[child] = 1, state
                stack.append((child, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(
            to_dense(bases, 0), to_dense(checks, ABSENT), to_dense(values, ABSENT)
        )

    def step(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte, returning the indices with a valid transition and their child states."""
        children = self.base[states] + next_bytes
        valid_indices = np.flatnonzero(self.check[children] == states)
        return valid_indices, children[valid_indices]
