"""A compressed radix (Patricia) trie over byte strings, for use within a single task."""

from __future__ import annotations

from collections.abc import Iterator

# Approximate Python memory overhead of a node and its children dict.
NODE_BYTES = 400


class Node:
    """A trie node with the label of its incoming edge, and a ``value`` if a key ends here."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.value = None


class RadixTrie:
    """A collision-free index: two keys map to the same node only if they are byte-identical."""

    def __init__(self) -> None:
        self._root = Node(b"")
        self.held_bytes = 0

    def insert(self, key: bytes) -> Node:
        """Return the node for ``key``, creating it if the key is new."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                self.held_bytes += NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = self._fork(
                    child, memoryview(key)[depth:]
                )
            node, depth = child, depth + len(child.label)
        return node

    def spill(self) -> Iterator[tuple[bytes, object]]:
        """Drain the trie, yielding all key-value pairs and freeing one subtree at a time."""
        stack = [(b"", self._root)]
        self._root, self.held_bytes = Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            stack.extend((key, child) for child in node.children.values())
            if node.value is not None:
                yield key, node.value

    def _fork(self, child: Node, suffix: memoryview) -> Node:
        """Split the edge to ``child`` where ``suffix`` diverges or ends, and return the new parent."""
        mismatches = (i for i, (a, b) in enumerate(zip(child.label, suffix)) if a != b)
        prefix_length = next(mismatches, len(suffix))
        parent = Node(child.label[:prefix_length])
        child.label = child.label[prefix_length:]
        parent.children[child.label[0]] = child
        self.held_bytes += NODE_BYTES
        return parent
