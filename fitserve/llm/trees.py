"""Reading trained decision trees as plain rules."""

from __future__ import annotations

from typing import NamedTuple

# One step of a path: feature number, threshold, and whether the feature must exceed it.
Step = tuple[int, float, bool]


class Leaf(NamedTuple):
    path: tuple[Step, ...]
    value: float


def leaves(model) -> list[Leaf]:
    """The leaves of a Spark ML tree over continuous features, each with the path that leads to it."""
    found, todo = [], [(model._call_java("rootNode"), ())]
    while todo:
        node, path = todo.pop()
        if node.getClass().getSimpleName() == "LeafNode":
            found.append(Leaf(path, node.prediction()))
            continue
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        todo += [(node.leftChild(), (*path, (feature, threshold, False))), (node.rightChild(), (*path, (feature, threshold, True)))]
    return found
