"""Feature vector layout, and feature vectors stored as plain table columns.

Slots are assigned in attribute order. A continuous attribute takes one slot. A categorical
(symbolic) attribute with n levels takes n + 1 one-hot slots, the last for null and unseen values.
If it was constant in the training data, it takes a single slot that holds its index.

The encoding functions expect *indexed* records, as returned by the layout's ``dictionary.index``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trialworks.functions.sql import array, lookup, is_in, value_at_index, quoted
from trialworks.operators.levels import LevelDictionary, fit_level_dictionary
from trialworks.operators.profiling import column_name, stack_columns
from trialworks.schema import RecordSchema
from trialworks.sources.tables import create_local_dataframe


class FeatureSlot(NamedTuple):
    """Metadata for one feature vector slot. ``kind`` is continuous, level, other or index."""

    attribute: str
    kind: str
    level_index: int | None = None


@dataclass(frozen=True)
class FeatureLayout:
    """Mapping from attributes to feature vector slots, fitted on training data."""

    schema: RecordSchema
    dictionary: LevelDictionary

    @classmethod
    def learn(cls, history_df: DataFrame, schema: RecordSchema) -> FeatureLayout:
        return cls(schema, fit_level_dictionary(history_df, schema.symbolic))

    @cached_property
    def one_hot(self) -> tuple[str, ...]:
        """The categorical attributes with more than one distinct value, counting null as a value."""
        sizes = self.dictionary.sizes
        with_nulls = self.dictionary.with_nulls
        return tuple(
            a for a in self.schema.symbolic if sizes[a] + (a in with_nulls) > 1
        )

    @cached_property
    def widths(self) -> dict[str, int]:
        sizes = self.dictionary.sizes
        return {
            a: sizes[a] + 1 if a in self.one_hot else 1 for a in self.schema.attributes
        }

    @cached_property
    def offsets(self) -> dict[str, int]:
        """The first slot of each attribute."""
        return dict(
            zip(self.widths, accumulate(self.widths.values(), initial=0), strict=False)
        )

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    def describe(self, slot: int) -> FeatureSlot:
        attribute = next(a for a in reversed(self.offsets) if self.offsets[a] <= slot)
        index = slot - self.offsets[attribute]
        if attribute not in self.one_hot:
            return FeatureSlot(
                attribute,
                "index" if attribute in self.schema.symbolic else "continuous",
            )
        if index == self.widths[attribute] - 1:
            return FeatureSlot(attribute, "other")
        return FeatureSlot(attribute, "level", index)


def build_slot_table(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    """Return one row of ``slot, attribute, kind, level`` for every slot."""
    last_slots = [
        layout.offsets[name] + width - 1 for name, width in layout.widths.items()
    ]
    non_level_slots_df = create_local_dataframe(
        spark,
        [(slot, *layout.describe(slot)) for slot in last_slots],
        "slot int, attribute string, kind string, level string",
    )
    slot_expr = f"{lookup(layout.offsets, 'column_name')} + level_index"
    levels_df = layout.dictionary.table(spark).filter(
        is_in("column_name", layout.one_hot)
    )
    return non_level_slots_df.union(
        levels_df.selectExpr(slot_expr, "column_name", "'level'", "level")
    )


def hot_slots(indexed_df: DataFrame, key: str, layout: FeatureLayout) -> DataFrame:
    """Return the vector ``width`` and active index (``hot_slot``) per record and one-hot attribute."""
    width_expr = value_at_index(
        [layout.widths[name] for name in layout.one_hot], "column_no"
    )
    return (
        stack_columns(indexed_df, layout.one_hot, keep=[key])
        .selectExpr(
            key,
            f"string({column_name(layout.one_hot)}) AS attribute",
            f"int({width_expr}) AS width",
            "int(value) AS hot_slot",
        )
        .selectExpr("*", "hot_slot < width - 1 AS is_known")
    )


def assemble_sparse_vectors(
    indexed_df: DataFrame, key: str, layout: FeatureLayout
) -> DataFrame:
    """Build a sparse vector per complete record: ``width`` and the non-zero ``slots`` and ``values``.

    Unlike an MLlib vector column, this has no per-slot metadata, so it scales to any width.
    """
    slots_expr = array(
        f"{offset} + {quoted(name)}" if name in layout.one_hot else str(offset)
        for name, offset in layout.offsets.items()
    )
    values_expr = array(
        "1D" if name in layout.one_hot else f"double({quoted(name)})"
        for name in layout.offsets
    )
    return indexed_df.selectExpr(
        key, f"{slots_expr} AS slots", f"{values_expr} AS values"
    ).selectExpr(
        key,
        f"{layout.width} AS width",
        "filter(slots, (slot, at) -> values[at] != 0) AS slots",
        "array_remove(values, 0D) AS values",
    )


def explode_vectors(vectors_df: DataFrame) -> DataFrame:
    """Explode sparse vectors into one row per entry: the other columns, then ``slot, value``.

    The outer explode prevents Spark from recomputing each vector just to check its size.
    """
    other_columns = [
        name for name in vectors_df.columns if name not in ("slots", "values")
    ]
    return (
        vectors_df.selectExpr(
            *other_columns, "slots", "posexplode_outer(values) AS (at, value)"
        )
        .filter("at IS NOT NULL")
        .selectExpr(*other_columns, "slots[at] AS slot", "value")
    )


def explode_normalized_vectors(vectors_df: DataFrame) -> DataFrame:
    """Explode sparse vectors into L2-normalized entries, keeping the original ``norm``."""
    norm_expr = "aggregate(values, 0D, (length, value) -> hypot(length, value))"
    entries_df = explode_vectors(vectors_df.selectExpr("*", f"{norm_expr} AS norm"))
    return entries_df.selectExpr("* EXCEPT (value)", "value / norm AS value")
