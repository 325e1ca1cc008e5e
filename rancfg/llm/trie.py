"""A compressed radix trie (Patricia trie) over byte strings."""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """The end of an edge: its bytes, the nodes below by their first byte, and
    what is stored for the string that ends here, if one does."""

    __slots__ = ("label", "below", "value")

    def __init__(self, label: bytes):
        self.label, self.below, self.value = label, {}, None


#: Bytes that a node takes besides its label, roughly.
NODE_BYTES = 300


def common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings with a value each. Common beginnings are stored once.

    ``size`` is about the memory it takes. ``largest_branch`` removes strings by
    whole subtrees where that is too much.
    """

    def __init__(self) -> None:
        self.root, self.branches = Node(b""), {}

    @property
    def size(self) -> int:
        return sum(self.branches.values())

    def node(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if there is none."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.branches[text[0]] = self.branches.get(text[0], 0) + len(text) - at + NODE_BYTES
                return child
            if not text.startswith(child.label, at):
                same = common_length(child.label, text, at)
                upper = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                self.branches[text[0]] += NODE_BYTES
                child = upper
            node, at = child, at + len(child.label)
        return node

    def largest_branch(self) -> Iterator[tuple[bytes, object]]:
        """Take out all strings that share the first byte which takes the most memory."""
        first = max(self.branches, key=self.branches.get)
        del self.branches[first]
        return self._strings(self.root.below.pop(first))

    def drain(self) -> Iterator[tuple[bytes, object]]:
        """All strings with their values; the trie is empty afterwards."""
        root, self.root, self.branches = self.root, Node(b""), {}
        return self._strings(root)

    @staticmethod
    def _strings(top: Node) -> Iterator[tuple[bytes, object]]:
        waiting = [(b"", top)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.value is not None:
                yield text, node.value
            waiting.extend((text, child) for child in node.below.values())
