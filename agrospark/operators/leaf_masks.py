"""Score large tree ensembles by leaf masks instead of nested conditions.

Each tree has one bit per leaf, lowest for the leaf reached by always going to ``yes``. A split that sends a value to ``no``
clears the bits of its ``yes`` side; of the bits that all splits leave, the lowest is the leaf reached. Per feature, the
thresholds of all trees are sorted and the masks between two thresholds are combined beforehand, so a row needs one search per feature
and one lookup per feature and tree, whatever the depth.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from agrospark.operators.scoring import Ensemble, Node

MOST_LEAVES = 64
_ALL = np.uint64(2**64 - 1)


def can_mask(ens: Ensemble) -> bool:
    """Whether every tree has at most 64 leaves and sends missing values to one of the two sides of each split."""
    return all(sum(n.is_leaf for n in tree.values()) <= MOST_LEAVES
               and all(n.is_leaf or n.missing is None or n.missing in (n.left, n.right) for n in tree.values())
               for tree in ens.trees.values())


class LeafMasks:
    """An ensemble as sorted thresholds, masks and leaf values."""

    def __init__(self, ens: Ensemble):
        trees = [ens.trees[t] for t in sorted(ens.trees)]
        self._mean, self._scale, self._base = ens.mean, ens.scale, ens.base_margin
        self._side = "left" if ens.comparison == "<=" else "right"
        self._leaves = np.zeros((len(trees), MOST_LEAVES))
        found: list[list[tuple[float, int, int, bool]]] = [[] for _ in ens.features]
        for t, tree in enumerate(trees):
            self._collect(tree, t, found)
        self._thresholds, self._masks = [], []
        for splits in found:
            splits.sort(key=lambda s: s[0])
            masks = np.full((len(splits) + 2, len(trees)), _ALL)
            for i, (_, t, cleared, missing_goes_no) in enumerate(splits):
                masks[i + 1] = masks[i]
                masks[i + 1, t] &= ~np.uint64(cleared)
                if missing_goes_no:
                    masks[-1, t] &= ~np.uint64(cleared)
            # The last row is for missing values; the loop above fills all rows before it.
            self._thresholds.append(np.array([s[0] for s in splits]))
            self._masks.append(np.ascontiguousarray(masks.T))

    def _collect(self, tree: Mapping[int, Node], t: int, found: list) -> None:
        """Number the leaves of a tree from yes to no, and note what each split clears."""
        count = 0

        def walk(node_id: int) -> int:
            nonlocal count
            n = tree[node_id]
            if n.is_leaf:
                self._leaves[t, count] = n.leaf_value
                count += 1
                return 1 << count - 1
            yes = walk(n.left)
            no = walk(n.right)
            found[n.feature].append((n.threshold, t, yes, n.missing != n.left))
            return yes | no

        walk(0)

    def margins(self, values: list[np.ndarray], missing: list[np.ndarray]) -> np.ndarray:
        """Intercept plus the reached leaves, added in tree order, for columns of feature values and their null marks."""
        places = []
        for x, null, mean, scale, thresholds in zip(values, missing, self._mean, self._scale, self._thresholds):
            place = np.searchsorted(thresholds, (x - mean) / scale, self._side)
            places.append(np.where(null, len(thresholds) + 1, place))
        total = np.full(len(values[0]), self._base)
        for t, leaves in enumerate(self._leaves):
            left = self._masks[0][t][places[0]]
            for masks, place in zip(self._masks[1:], places[1:]):
                left &= masks[t][place]
            total += leaves[np.bitwise_count((left & -left) - np.uint64(1))]
        return total
