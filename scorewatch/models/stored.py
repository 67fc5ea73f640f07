"""Propensity model definition, registry serialization and scoring.

The score is ``1 / (1 + exp(-margin))``. The margin is the sum of the intercept, the row's leaf value in
each tree, and ``weight * (x - center) / spread`` for each weight. Non-finite values are treated as missing:
they are routed by ``missing_left`` at splits and contribute zero to linear terms.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorewatch.batches import to_numpy_arrays
from scorewatch.functions.columns import finite_or_null, number
from scorewatch.models.trees import Node, Tree, add_trees
from scorewatch.operators.registry import PRODUCTION
from scorewatch.schema import (
    DECISION_THRESHOLD,
    FEATURES,
    NODES_TYPE,
    WEIGHTS_TYPE,
    require_columns,
)
from scorewatch.session import create_local_df

MODEL_SCHEMA = f"intercept double, nodes {NODES_TYPE}, weights {WEIGHTS_TYPE}"
MODELS_PER_BATCH = 16


class Weight(NamedTuple):
    feature: str
    center: float
    spread: float
    weight: float

    def term(self) -> str:
        """Return the SQL expression for this weight's contribution to the margin."""
        scaled = f"{number(self.weight)} * ({finite_or_null(self.feature)} - {number(self.center)}) / {number(self.spread)}"
        return f"coalesce({scaled}, 0D)"


def probability(margin: str) -> str:
    return f"1 / (1 + exp(-{margin}))"


def will_open_card(score: str) -> str:
    return f"{score} >= {number(DECISION_THRESHOLD)}"


@dataclass(frozen=True)
class Model:
    """A model with an intercept plus trees, linear weights or both. Trees reference ``inputs`` by index."""

    intercept: float
    trees: Sequence[Tree] = ()
    weights: Sequence[Weight] = ()
    inputs: Sequence[str] = FEATURES
    name: str | None = None
    version_no: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Model":
        """Deserialize a model from a registry row or a row produced by ``to_frame``."""
        nodes_by_tree = defaultdict(dict)
        for node in row.nodes:
            nodes_by_tree[node.tree_no][node.node_no] = node
        inputs = (
            sorted({node.feature for node in row.nodes if node.feature is not None})
            or FEATURES[:1]
        )

        def build_tree(nodes: dict[int, Row]) -> Tree:
            node_indices = {node_no: i for i, node_no in enumerate(sorted(nodes))}
            return [
                (
                    Node(n.leaf_value, n.cover)
                    if n.feature is None
                    else Node(
                        cover=n.cover,
                        feature=inputs.index(n.feature),
                        threshold=n.threshold,
                        missing_left=n.missing_left,
                        left=node_indices[n.left_no],
                        right=node_indices[n.right_no],
                        gain=n.gain,
                    )
                )
                for n in map(nodes.get, node_indices)
            ]

        fields = row.asDict()
        return cls(
            intercept=row.intercept,
            trees=[
                build_tree(nodes_by_tree[tree_no]) for tree_no in sorted(nodes_by_tree)
            ],
            weights=[Weight(*weight) for weight in row.weights],
            inputs=inputs,
            name=fields.get("model_name"),
            version_no=fields.get("version_no"),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize to a single-row DataFrame with the registry's ``intercept``, ``nodes`` and ``weights`` columns."""

        def serialize_node(tree_no: int, node_no: int, node: Node) -> dict:
            common_fields = {
                "tree_no": tree_no,
                "node_no": node_no,
                "cover": node.cover,
            }
            if node.feature is None:
                return {**common_fields, "leaf_value": node.value}
            return {
                **common_fields,
                "feature": self.inputs[node.feature],
                "threshold": node.threshold,
                "missing_left": node.missing_left,
                "left_no": node.left,
                "right_no": node.right,
                "gain": node.gain,
            }

        nodes = [
            serialize_node(t, n, node)
            for t, tree in enumerate(self.trees)
            for n, node in enumerate(tree)
        ]
        return create_local_df(
            spark,
            [(self.intercept, nodes, [w._asdict() for w in self.weights])],
            MODEL_SCHEMA,
        )

    def used_features(self) -> list[str]:
        """Return the sorted names of the features used by tree splits or linear weights."""
        split_features = {
            self.inputs[node.feature]
            for tree in self.trees
            for node in tree
            if node.feature is not None
        }
        return sorted(split_features | {weight.feature for weight in self.weights})

    def on_inputs(
        self, batch_fn: Callable[[list], pa.Array], result_type: str
    ) -> Column:
        """Apply ``batch_fn`` to the trees' input columns as an Arrow UDF."""

        def process_batch(*columns: pa.Array) -> pa.Array:
            return batch_fn(to_numpy_arrays(columns))

        return F.arrow_udf(process_batch, result_type)(
            *(F.expr(f"double({finite_or_null(name)})") for name in self.inputs)
        )

    def margin(self) -> Column:
        """Return a column with each row's log-odds.

        Linear terms use a SQL expression. Trees run on Arrow batches because, as CASE expressions, as few as
        sixty trees exceed the JVM method size limit, which disables code generation and is slower.
        """
        intercept, trees = self.intercept, self.trees
        terms = [weight.term() for weight in self.weights]
        if not trees:
            return F.expr(" + ".join([number(intercept), *terms]))
        tree_margin = self.on_inputs(
            lambda columns: pa.array(add_trees(intercept, trees, columns)), "double"
        )
        return tree_margin + F.expr(" + ".join(terms)) if terms else tree_margin

    def score(self, df: DataFrame, output_col: str = "propensity_score") -> DataFrame:
        """Add the ``margin`` and score columns. Fails fast if a required feature column is missing."""
        require_columns(df, self.used_features(), "the table to score")
        return df.withColumn("margin", self.margin()).selectExpr(
            "*", f"{probability('margin')} AS {output_col}"
        )


def registered_models(registry: DataFrame, name: str) -> Iterator[list[Model]]:
    """Yield all registered versions of a model, oldest first, in batches of up to ``MODELS_PER_BATCH``."""
    versions_df = remaining_df = registry.filter(registry.model_name == name)
    while rows := remaining_df.orderBy("version_no").limit(MODELS_PER_BATCH).collect():
        yield [Model.from_row(row) for row in rows]
        remaining_df = versions_df.filter(versions_df.version_no > rows[-1].version_no)


def serving_version(registry: DataFrame, name: str) -> DataFrame:
    """Return the registry row for a model's highest Production version, or an empty DataFrame if there is none."""
    production_df = registry.filter(
        (registry.model_name == name) & (registry.stage == PRODUCTION)
    )
    return production_df.orderBy(F.desc("version_no"), F.desc("version_id")).limit(1)


def production_model(registry: DataFrame, name: str) -> Model | None:
    """Load the serving version of the named model, or return None if there is none."""
    rows = serving_version(registry, name).collect()
    return Model.from_row(rows[0]) if rows else None
