"""A compressed radix (Patricia) trie of byte strings that supports spilling whole subtrees."""

from collections.abc import Iterator

import numpy as np

# A string, with the minimum id and the count of the rows that contain it.
Terminal = tuple[bytes, int | None, int]

# Approximate memory overhead of a leaf and its parent branch node, excluding their labels.
NODE_BYTES = 600


class _Node:
    """A trie node with its incoming edge label. A child of None marks a spilled subtree."""

    def __init__(self, label: bytes, weight: int):
        self.label, self.weight = label, weight
        self.children: dict[int, _Node | None] = {}
        self.owner: int | None = None
        self.copies = 0

    def fork(self, other: bytes) -> "_Node":
        """Split the label after its common prefix with `other` and return the new parent node."""
        size = min(len(self.label), len(other))
        mismatches = np.frombuffer(self.label, np.uint8, size) != np.frombuffer(
            other, np.uint8, size
        )
        prefix_len = int(mismatches.argmax()) if mismatches.any() else size
        parent = _Node(self.label[:prefix_len], self.weight)
        self.label, self.weight = self.label[prefix_len:], self.weight - prefix_len
        parent.children[self.label[0]] = self
        return parent

    def heaviest_child(self) -> "_Node | None":
        """Return the child with the largest subtree in bytes, if any."""
        return max(
            filter(None, self.children.values()), key=lambda n: n.weight, default=None
        )

    def terminals(self, prefix: bytes) -> Iterator[Terminal]:
        """Yield the strings ending in this subtree, where `prefix` is the path leading to it."""
        stack = [(self, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.copies:
                yield text, node.owner, node.copies
            stack.extend((child, text) for child in node.children.values() if child)


class RadixTrie:
    """A trie of distinct strings whose terminal nodes store each string's minimum id and count."""

    def __init__(self):
        self._root = _Node(b"", 0)
        self._strings = 0

    @property
    def weight(self) -> int:
        """Approximate memory usage of the trie in bytes."""
        return self._root.weight

    def terminals(self) -> Iterator[Terminal]:
        """Iterate over all strings that have not been spilled."""
        return self._root.terminals(b"")

    def insert(self, text: bytes, row_id: int | None, count: int) -> bool:
        """Add `count` occurrences of a string, or return False if its subtree was spilled."""
        path, depth = [self._root], 0
        while depth < len(text):
            children, byte = path[-1].children, text[depth]
            if byte not in children:
                children[byte] = _Node(text[depth:], len(text) - depth + NODE_BYTES)
                for ancestor in path:
                    ancestor.weight += children[byte].weight
            elif children[byte] is None:
                return False
            elif not text.startswith(children[byte].label, depth):
                children[byte] = children[byte].fork(text[depth:])
            path.append(children[byte])
            depth += len(children[byte].label)
        terminal = path[-1]
        self._strings += not terminal.copies
        terminal.copies += count
        if terminal.owner is None or (row_id is not None and row_id < terminal.owner):
            terminal.owner = row_id
        return True

    def spill(self) -> list[Terminal]:
        """Evict a subtree of up to half the trie's size and return its strings.

        At least one string always remains in a non-empty trie.
        """
        parent = self._root
        prefix = b""
        child = self._root.heaviest_child()
        while child and 2 * child.weight > self.weight and child.heaviest_child():
            parent = child
            prefix = prefix + child.label
            child = child.heaviest_child()
        spilled = list(child.terminals(prefix)) if child else []
        if child is None or len(spilled) == self._strings:
            return []
        parent.children[child.label[0]] = None
        self._strings -= len(spilled)
        self._lighten(prefix, child.weight)
        return spilled

    def _lighten(self, prefix: bytes, weight: int) -> None:
        node, depth = self._root, 0
        node.weight -= weight
        while depth < len(prefix):
            node = node.children[prefix[depth]]
            node.weight -= weight
            depth += len(node.label)
