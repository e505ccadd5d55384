"""One block of a Merkle tree, stored in van Emde Boas order (Prokop, "Cache-Oblivious Algorithms", 1999).

The tree is split at half its height. The top half is stored first, followed by each bottom subtree, and every part is
laid out recursively. A leaf-to-root path therefore touches few cache lines or pages, regardless of their size.
No pointers are stored: a node's address is computed from its level and index.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from wattloom.llm import ragged

DIGEST_BYTES = 32
_HEX_DIGITS = 2 * DIGEST_BYTES


def _bytes_to_digests(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)


def _digests_to_hex(digests: np.ndarray) -> bytes:
    return digests.tobytes().hex().encode()


@dataclass(frozen=True)
class TreeLayout:
    """Layout of a tree with up to ``fanout`` children per node and its root ``height`` levels above the leaves."""

    fanout: int
    height: int

    @property
    def capacity(self) -> int:
        """The maximum number of leaves."""
        return self.fanout**self.height

    def fitted_to(self, num_leaves: int) -> TreeLayout:
        """Return the shortest layout that holds ``num_leaves`` leaves, capped at this layout's height."""
        heights = (
            height for height in range(self.height) if self.fanout**height >= num_leaves
        )
        return TreeLayout(self.fanout, next(heights, self.height))

    def address(self, level: int, index: np.ndarray) -> np.ndarray:
        """Return the addresses of the given nodes on ``level``. Leaves are on level 0; the root has address 0."""
        depth = self.height - level
        levels = self.height + 1
        offset = np.zeros_like(index)
        while levels > 1:
            top_levels = levels // 2
            if depth < top_levels:
                levels = top_levels
            else:
                depth = depth - top_levels
                levels = levels - top_levels
                subtree, index = np.divmod(index, self.fanout**depth)
                offset += self._nodes_in(top_levels) + subtree * self._nodes_in(levels)
        return offset

    def build(self, leaf_digests: bytes) -> bytes:
        """Build the serialized tree. A parent is the SHA-256 of its children's hex digests; unused nodes are zero."""
        nodes = np.zeros((self._nodes_in(self.height + 1), DIGEST_BYTES), np.uint8)
        addresses = self.address(0, np.arange(len(leaf_digests) // DIGEST_BYTES))
        nodes[addresses] = _bytes_to_digests(leaf_digests)
        stride = self.fanout * _HEX_DIGITS
        for level in range(1, self.height + 1):
            children = _digests_to_hex(nodes[addresses])
            parents = [
                sha256(children[start : start + stride]).digest()
                for start in range(0, len(children), stride)
            ]
            addresses = self.address(level, np.arange(len(parents)))
            nodes[addresses] = _bytes_to_digests(b"".join(parents))
        return nodes.tobytes()

    def siblings(
        self, tree_bytes: bytes, num_leaves: int, leaf_indices: np.ndarray
    ) -> pa.ListArray:
        """Return the ``left`` and ``right`` sibling digests at each level of each given leaf's path to the root."""
        leaves_per_node = self.fanout ** np.arange(self.height)
        path = (leaf_indices[:, None] // leaves_per_node)[:, :, None]
        sibling_indices = path - path % self.fanout + np.arange(self.fanout)
        addresses = np.empty_like(sibling_indices)
        for level in range(self.height):
            addresses[:, level] = self.address(level, sibling_indices[:, level])

        def concat_digests(mask: np.ndarray) -> pa.Array:
            offsets = ragged.lengths_to_offsets(
                mask.sum(axis=2).ravel() * _HEX_DIGITS
            ).astype(np.int32)
            hex_data = _digests_to_hex(_bytes_to_digests(tree_bytes)[addresses[mask]])
            return pa.Array.from_buffers(
                pa.string(),
                path.size,
                [None, pa.py_buffer(offsets), pa.py_buffer(hex_data)],
            )

        exists = sibling_indices * leaves_per_node[:, None] < num_leaves
        proof_steps = ragged.to_struct_array(
            left=concat_digests(sibling_indices < path),
            right=concat_digests((sibling_indices > path) & exists),
        )
        return ragged.to_list_array(
            np.arange(len(leaf_indices) + 1) * self.height, proof_steps
        )

    def _nodes_in(self, levels: int) -> int:
        return (self.fanout**levels - 1) // (self.fanout - 1)
