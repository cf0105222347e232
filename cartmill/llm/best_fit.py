"""Best-fit-decreasing bin packing within a single task."""

from __future__ import annotations

from collections.abc import Sequence

Bin = tuple[int, int]  # (remaining capacity, bin index)


class _Node:
    __slots__ = ("key", "children", "height")

    def __init__(self, key: Bin):
        self.key = key
        self.children = [None, None]
        self.height = 1


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _rotate(node: _Node, side: int) -> _Node:
    """Rotate the subtree so the child on ``side`` (0 = left, 1 = right) becomes its root."""
    child = node.children[side]
    node.children[side], child.children[1 - side] = child.children[1 - side], node
    for rotated_node in (node, child):
        rotated_node.height = 1 + max(map(_height, rotated_node.children))
    return child


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    if abs(left_height - right_height) < 2:
        node.height = 1 + max(left_height, right_height)
        return node
    side = int(right_height > left_height)
    child = node.children[side]
    if _height(child.children[1 - side]) > _height(child.children[side]):
        node.children[side] = _rotate(child, 1 - side)
    return _rotate(node, side)


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _Node(key)
    side = int(key > node.key)
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _delete(node: _Node, key: Bin) -> _Node | None:
    side = int(key >= node.key)
    if key == node.key:
        if None in node.children:
            return node.children[0] or node.children[1]
        node.key = key = _find_extreme_key(node.children[1], 0)
    node.children[side] = _delete(node.children[side], key)
    return _rebalance(node)


def _find_extreme_key(node: _Node, side: int) -> Bin:
    while node.children[side]:
        node = node.children[side]
    return node.key


class BinTree:
    """AVL tree of bins ordered by remaining capacity."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Bin) -> None:
        self._root = _insert(self._root, key)

    def remove(self, key: Bin) -> None:
        self._root = _delete(self._root, key)

    def roomiest(self) -> Bin:
        return _find_extreme_key(self._root, 1)

    def tightest(self, size: int) -> Bin | None:
        """Return the fullest bin that fits ``size``, or None. Ties go to the lowest bin index."""
        node, best_bin = self._root, None
        while node:
            if node.key[0] >= size:
                best_bin, node = node.key, node.children[0]
            else:
                node = node.children[1]
        return best_bin


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int, most_bins: int | None = None
) -> list[int]:
    """Return each item's zero-based bin index. Equal-sized items are packed in input order.

    An item that fits in no existing bin opens a new one, even if it exceeds ``capacity``. Once
    ``most_bins`` bins are open, it overfills the least-loaded bin instead.
    """
    tree, num_bins = BinTree(), 0
    assignments = [0] * len(sizes)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        target_bin = tree.tightest(sizes[item_index])
        if target_bin or num_bins == most_bins:
            target_bin = target_bin or tree.roomiest()
            tree.remove(target_bin)
        else:
            target_bin = (capacity, num_bins)
            num_bins = num_bins + 1
        remaining_capacity, assignments[item_index] = target_bin
        tree.add((remaining_capacity - sizes[item_index], assignments[item_index]))
    return assignments


def compute_balanced_capacity(sizes: Sequence[int], num_bins: int) -> int:
    """Return the mean bin load, rounded up, excluding bins whose single item exceeds that mean."""
    remaining_size = sum(sizes)
    for size in sorted(sizes, reverse=True):
        if size * num_bins <= remaining_size or num_bins == 1:
            break
        remaining_size = remaining_size - size
        num_bins = num_bins - 1
    return -(-remaining_size // num_bins)
