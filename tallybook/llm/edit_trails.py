"""Persistent sequences of one-letter edits with logarithmic-time append and comparison.

With plain strings, a dynamic program that breaks ties lexicographically by edit sequence would need linear-time copies
and comparisons at every step. Here a sequence is represented by its last node and shares its prefix with its parent.
"""

from __future__ import annotations

# A polynomial rolling hash modulo a Mersenne prime.
HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class EditPath:
    """The path `parent` extended by `edit`. `ancestors[k]` is this path minus its last 2**k edits (binary lifting)."""

    __slots__ = ("ancestors", "digest", "edit", "length")

    def __init__(self, parent: EditPath | None = None, edit: str = ""):
        self.edit = edit
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * HASH_BASE + ord(edit)) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: EditPath) -> bool:
        """Return whether this path sorts lexicographically before `other`."""
        min_length = min(self.length, other.length)
        mismatch = _edits_after_common_prefix(
            self.prefix(min_length), other.prefix(min_length)
        )
        return mismatch[0] < mismatch[1] if mismatch else self.length < other.length

    def prefix(self, length: int) -> EditPath:
        """Return the path consisting of the first `length` edits."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


def _edits_after_common_prefix(
    left: EditPath, right: EditPath
) -> tuple[str, str] | None:
    """Return the first pair of differing edits in two equal-length paths, or None if the paths are equal.

    Different hashes guarantee different prefixes, so the search jumps back to the shortest such pair. Equal hashes may
    be a collision, so the search continues from that pair's parents unless they are the same node.
    """
    first_mismatch = None
    while left is not right and left.length:
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        if left.edit != right.edit:
            first_mismatch = left.edit, right.edit
        left = left.ancestors[0]
        right = right.ancestors[0]
    return first_mismatch
