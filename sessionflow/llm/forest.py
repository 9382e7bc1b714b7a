"""A random forest trained with Spark ML and evaluated as a native column expression."""

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, sequence, when, xxhash64

from sessionflow.llm.columns import typed_literal, let
from sessionflow.sources.storage import materialize

_NODES_SCHEMA = (
    "array<struct<feature int, threshold double, low int, high int, vote double>>"
)
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat node list. Each leaf has a ``vote`` and points back to itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, *, trees: int, depth: int, max_examples: int
    ) -> "Forest":
        """Train a forest to predict a boolean ``label`` from an array of ``features``.

        Uses at most ``max_examples`` labelled rows, choosing those with the lowest hashes.
        """
        labelled = examples.filter(col("label").isNotNull())
        sample = materialize(
            labelled.orderBy(xxhash64("features", "label")).limit(max_examples)
        )
        if sample.isEmpty():
            raise ValueError("there are no labelled examples to learn from")
        classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0)
        vectors = array_to_vector("features").alias("features")
        model = classifier.fit(sample.select(vectors, col("label").cast("double")))
        return cls(*_parse_trees(model.toDebugString), depth)

    def probability(self, features: Column) -> Column:
        """Return the fraction of trees that predict true."""
        nodes = typed_literal(self.nodes, _NODES_SCHEMA)
        levels = sequence(lit(1), lit(self.depth))

        def sum_votes(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = values[node["feature"]] <= node["threshold"]
                return nodes[when(is_low, node["low"]).otherwise(node["high"])]

            def add_tree_vote(acc: Column, root: Column) -> Column:
                return acc + aggregate(levels, nodes[root], descend)["vote"]

            return aggregate(
                typed_literal(self.roots, "array<int>"), lit(0.0), add_tree_vote
            )

        return let(features, sum_votes) / len(self.roots)


def _parse_trees(debug_string: str) -> tuple[list[dict], list[int]]:
    """Parse nodes and root indices from ``toDebugString``, which lists each tree in preorder."""
    nodes, roots, pending_splits = [], [], []
    for line in map(str.strip, debug_string.splitlines()):
        node_index = len(nodes)
        if line.startswith("Tree"):
            roots.append(node_index)
        elif split := _SPLIT.match(line):
            nodes.append(
                {
                    "feature": int(split[1]),
                    "threshold": float(split[2]),
                    "low": node_index + 1,
                }
            )
            pending_splits.append(nodes[-1])
        elif line.startswith("Else"):
            pending_splits.pop()["high"] = node_index
        elif line.startswith("Predict"):
            vote = float(line.split()[1])
            nodes.append(
                {
                    "feature": 0,
                    "threshold": 0.0,
                    "low": node_index,
                    "high": node_index,
                    "vote": vote,
                }
            )
    return nodes, roots
