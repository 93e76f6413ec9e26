"""Reference predictor parsed from fitted trees' debug strings, used to verify Spark's output."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

from listinglens.llm.boosting import BoostedTrees

type Function = Callable[[Sequence[float]], float]


def build_reference_predictor(trees: BoostedTrees) -> Function:
    def parse_node(lines: Iterator[str]) -> Function:
        line = next(lines)
        if not (split_match := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
            return lambda features: float(line.split()[-1])
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return lambda features: (
            left if features[int(split_match[1])] <= float(split_match[2]) else right
        )(features)

    predictors = [
        parse_node(iter(tree.toDebugString.splitlines()[1:]))
        for tree in trees.ensemble.trees
    ]
    weighted_predictors = list(zip(trees.ensemble.treeWeights, predictors, strict=True))
    return lambda features: 1 / (
        1
        + math.exp(
            -2
            * sum(weight * predict(features) for weight, predict in weighted_predictors)
        )
    )
