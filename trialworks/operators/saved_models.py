"""Score records with externally trained models stored as tables.

A model must fit on one machine; its parameter count is checked on load. Parameters are compiled
into column expressions, so scoring takes a single pass with no join and works for both batch and
streaming input. Duplicate records get identical scores, so they are deduplicated after scoring,
when only a few columns are left to shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

from trialworks.functions.numbers import sigmoid
from trialworks.functions.sql import (
    array,
    literal_array,
    literal,
    alias_columns,
    value_at_index,
    quoted,
)
from trialworks.operators.levels import InMemoryLevelDictionary
from trialworks.operators.records import filter_complete_records, deduplicate
from trialworks.schema import RecordSchema
from trialworks.sources.tables import collect_bounded

MAX_PARAMETERS = 2_000_000

# Trees within these limits compile to nested conditionals, which run fastest. Larger trees are
# traversed using node arrays, so their size doesn't affect the query plan. Both reach the same leaves.
MAX_NESTED_NODES = 255
MAX_NESTED_DEPTH = 16


@dataclass(frozen=True)
class LinearModels:
    """Logistic regression models keyed by ID, as SQL expressions over the output of ``prepare``.

    A model's margin is its intercept plus its per-attribute contributions in ``parts``.
    """

    schema: RecordSchema
    levels: InMemoryLevelDictionary
    parts: Mapping[int, Mapping[str, str]]
    margins: Mapping[int, str]

    @classmethod
    def load(
        cls, models_df: DataFrame, schema: RecordSchema, max_terms: int = MAX_PARAMETERS
    ) -> LinearModels:
        """Load ``model_id, intercept, terms`` rows, where each term is ``(attribute, level, weight)``."""
        terms_df = models_df.selectExpr("model_id", "intercept", "inline_outer(terms)")
        terms = defaultdict(list)
        levels_by_column = defaultdict(dict)
        for term in collect_bounded(
            terms_df, max_terms, "terms in the saved linear models"
        ):
            terms[term.model_id].append(term)
            if term.attribute in schema.symbolic and term.level is not None:
                levels_by_column[_index_column(term.attribute)][term.level] = None
        levels = InMemoryLevelDictionary(
            {name: list(values) for name, values in levels_by_column.items()}
        )
        contributions = {
            model_id: _contribution_exprs(terms[model_id], schema, levels)
            for model_id in sorted(terms)
        }
        margins = {
            model_id: f"({' + '.join([literal(terms[model_id][0].intercept), *exprs.values()])})"
            for model_id, exprs in contributions.items()
        }
        return cls(schema, levels, contributions, margins)

    def prepare(self, records: DataFrame) -> DataFrame:
        """Keep complete records and index their categorical levels once for all models."""
        alias_exprs = [
            f"{quoted(attr)} AS {quoted(_index_column(attr))}"
            for attr in self.schema.symbolic
        ]
        return self.levels.index(
            filter_complete_records(records, self.schema).selectExpr("*", *alias_exprs)
        )

    def score(
        self, records: DataFrame, key: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``margin, probability, prediction`` per model and distinct complete record."""
        return self._row_per_model(self._with_margins(records, key, keep), key, keep)

    def alerts(
        self, records: DataFrame, key: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``probability`` per model and distinct complete record predicted as class 1.

        Other records are dropped before deduplication, keeping their keys out of streaming state.
        """
        # Use a generator: a filter would be pushed below the projection and compute margins twice.
        alert_margins_expr = (
            "explode(if(array_max(margins) > 0, array(margins), NULL)) AS margins"
        )
        flagged_df = self._with_margins(records, key, keep).selectExpr(
            key, *keep, alert_margins_expr
        )
        scored_df = self._row_per_model(flagged_df, key, keep)
        return scored_df.filter("prediction = 1").drop("margin", "prediction")

    def _with_margins(
        self, records: DataFrame, key: str, keep: Sequence[str]
    ) -> DataFrame:
        margins_expr = (
            f"cast({array(self.margins.values())} AS array<double>) AS margins"
        )
        return self.prepare(records).selectExpr(key, *keep, margins_expr)

    def _row_per_model(
        self, scored_df: DataFrame, key: str, keep: Sequence[str]
    ) -> DataFrame:
        # Separate columns are cheaper to compare than an array of doubles.
        margin_columns = {
            f"_margin{i}": f"margins[{i}]" for i in range(len(self.margins))
        }
        return (
            deduplicate(
                scored_df.select(key, *keep, *alias_columns(**margin_columns)), key
            )
            .selectExpr(
                "*",
                f"posexplode(cast({array(margin_columns)} AS array<double>)) AS (at, margin)",
            )
            .selectExpr(
                f"bigint({value_at_index(self.margins, 'at')}) AS model_id",
                key,
                *keep,
                "margin",
                f"{sigmoid('margin')} AS probability",
                "int(margin > 0) AS prediction",
            )
        )


@dataclass(frozen=True)
class TreeModels:
    """Decision trees whose nodes are identified by their index in ``nodes``.

    A record goes left if a node's split condition is true and right otherwise. Its leaf is the
    first node that has no child on the selected branch.
    """

    schema: RecordSchema
    nodes: Sequence[Row]

    @classmethod
    def load(
        cls, nodes_df: DataFrame, schema: RecordSchema, max_nodes: int = MAX_PARAMETERS
    ) -> TreeModels:
        """Load trees from one row per node with its split condition, children and training counts."""
        return cls(
            schema, collect_bounded(nodes_df, max_nodes, "nodes in the saved trees")
        )

    @cached_property
    def roots(self) -> dict[str, int]:
        """The root index of each tree, keyed by the tree's leaf column in ``with_leaves``."""
        return {f"_leaf{i}": i for i, node in enumerate(self.nodes) if node.is_root}

    @cached_property
    def children(self) -> list[tuple[int | None, int | None]]:
        index_by_id = {node.node_id: i for i, node in enumerate(self.nodes)}
        return [
            (index_by_id.get(node.left_id), index_by_id.get(node.right_id))
            for node in self.nodes
        ]

    def top_down(self, root: int) -> list[tuple[int, int | None, int]]:
        """Return ``(node, parent, depth)`` for each node of a tree in breadth-first order."""
        queue = [(root, None, 0)]
        for node_index, _, depth in queue:
            queue += [
                (child, node_index, depth + 1)
                for child in set(self.children[node_index]) - {None}
            ]
        return queue

    def with_leaves(self, records: DataFrame) -> DataFrame:
        """Add one column per tree with the index of the record's leaf."""
        leaf_exprs = {}
        large_tree_roots = []
        max_depth = 0
        for name, root in self.roots.items():
            nodes = self.top_down(root)
            *_, depth = nodes[-1]
            if len(nodes) <= MAX_NESTED_NODES and depth <= MAX_NESTED_DEPTH:
                leaf_exprs[name] = self._nested(root)
            else:
                leaf_exprs[name], max_depth = f"_reached[{len(large_tree_roots)}]", max(
                    max_depth, depth
                )
                large_tree_roots.append(root)
        traversed_df = (
            self._walk(records, large_tree_roots, max_depth)
            if large_tree_roots
            else records
        )
        return traversed_df.select(
            *map(quoted, records.columns), *alias_columns(**leaf_exprs)
        )

    @property
    def leaves(self) -> str:
        """A SQL array of the leaf columns added by ``with_leaves``."""
        return f"cast({array(self.roots)} AS array<int>)"

    def node_field(self, field: str, position: str) -> str:
        """Build SQL that looks up an integer field of the node at ``position``."""
        return (
            f"bigint({value_at_index([node[field] for node in self.nodes], position)})"
        )

    def score(
        self, records: DataFrame, key: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``leaf_id, raw_score, probability, prediction`` per tree and distinct record."""
        leaves_df = self.with_leaves(records).selectExpr(key, *keep, *self.roots)
        fields = ("model_id", "node_id", "n_normal", "n_attack")
        return (
            deduplicate(leaves_df, key)
            .selectExpr(key, *keep, f"explode({self.leaves}) AS leaf")
            .selectExpr(
                "*",
                *[f"{self.node_field(field, 'leaf')} AS {field}" for field in fields],
            )
            .selectExpr(
                "model_id",
                key,
                *keep,
                "node_id AS leaf_id",
                "double(n_attack) AS raw_score",
                "try_divide(n_attack, double(n_normal) + n_attack) AS probability",
                "int(n_attack > n_normal) AS prediction",
            )
        )

    def _nested(self, at: int) -> str:
        left, right = (
            at if child is None else self._nested(child) for child in self.children[at]
        )
        attribute, value = self._test(self.nodes[at])
        if attribute is None or left == right:
            return str(right)
        comparison = "=" if isinstance(value, str) else "<="
        return f"if({quoted(attribute)} {comparison} {literal(value)}, {left}, {right})"

    def _walk(
        self, records: DataFrame, roots: Sequence[int], max_depth: int
    ) -> DataFrame:
        """Add ``_reached``, the node ``max_depth`` steps from each root. Leaves loop to themselves.

        Categorical levels are encoded as indexes, so every split is a numeric range check.
        """
        splits = list(map(self._test, self.nodes))
        level_indexes = defaultdict(dict)
        ranges = []
        for attribute, value in splits:
            if isinstance(value, str):
                index = float(
                    level_indexes[attribute].setdefault(
                        value, len(level_indexes[attribute])
                    )
                )
                ranges.append((index, index))
            else:
                ranges.append((-math.inf, value))
        aliases = {f"_tested_{attribute}": attribute for attribute in level_indexes}
        levels = InMemoryLevelDictionary(
            {alias: list(level_indexes[name]) for alias, name in aliases.items()}
        )
        feature_columns = {name: name for name in self.schema.continuous} | aliases
        index_by_attribute = {
            attribute: i for i, attribute in enumerate(feature_columns.values())
        }
        feature_indexes = [
            index_by_attribute.get(attribute, -1) for attribute, _ in splits
        ]
        lower, upper = (
            value_at_index(bounds, "at") for bounds in zip(*ranges, strict=True)
        )
        split_condition = f"get(_values, int({value_at_index(feature_indexes, 'at')})) BETWEEN {lower} AND {upper}"
        next_nodes = [
            i if child is None else child
            for i, pair in enumerate(self.children)
            for child in pair
        ]
        step_lambda = f"(at, _) -> int({value_at_index(next_nodes, f'2 * at + if({split_condition}, 0, 1)')})"
        traverse_lambda = (
            f"root -> aggregate(sequence(1, {max_depth}), root, {step_lambda})"
        )
        features_expr = array(f"double({quoted(name)})" for name in feature_columns)
        aliased_df = records.withColumns(
            {alias: records[quoted(attr)] for alias, attr in aliases.items()}
        )
        # Generators prevent Spark from recomputing either array at every reference.
        return (
            levels.index(aliased_df)
            .selectExpr("*", f"explode(array({features_expr})) AS _values")
            .selectExpr(
                "*",
                f"explode(array(transform({literal_array(roots)}, {traverse_lambda}))) AS _reached",
            )
        )

    def _test(self, node: Row) -> tuple[str | None, str | float]:
        """Return the split attribute and its level or threshold. A None attribute never matches."""
        if node.attribute in self.schema.symbolic and node.level is not None:
            return node.attribute, node.level
        has_threshold = node.threshold is not None and not math.isnan(node.threshold)
        if has_threshold and node.attribute in self.schema.continuous:
            return node.attribute, node.threshold
        return None, 0.0


def _contribution_exprs(
    terms: Sequence[Row], schema: RecordSchema, levels: InMemoryLevelDictionary
) -> dict[str, str]:
    """Build a SQL expression for each attribute's contribution to the margin.

    Duplicate terms are summed. Terms with a null weight or an unknown attribute are ignored.
    """
    coefficients = defaultdict(float)
    level_weights = defaultdict(lambda: defaultdict(float))
    for term in terms:
        if term.weight is None:
            continue
        if term.attribute in schema.continuous:
            coefficients[term.attribute] += term.weight
        elif term.attribute in schema.symbolic and term.level is not None:
            level_weights[term.attribute][term.level] += term.weight

    contributions = {
        name: f"{literal(coef)} * {quoted(name)}" for name, coef in coefficients.items()
    }
    for name, weights in level_weights.items():
        weights_by_index = [
            weights[level] for level in levels.levels[_index_column(name)]
        ]
        contributions[name] = (
            f"nvl({value_at_index(weights_by_index, quoted(_index_column(name)))}, 0D)"
        )
    return contributions


def _index_column(attribute: str) -> str:
    return f"_index_of_{attribute}"
