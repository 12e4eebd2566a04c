"""Pipeline stage that encodes records as MLlib feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.functions.sql import index_of, quoted
from trialworks.operators.levels import InMemoryLevelDictionary
from trialworks.operators.slots import FeatureLayout
from trialworks.schema import LABEL, RecordSchema

FEATURES_COL = "features"
TARGET_COL = "target"


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the attributes with ``features`` and indexes the label, if present, as ``target``.

    All fitted state is stored in params, so the stage is saved and loaded with its pipeline.
    It needs no shuffle and supports streaming DataFrames. Continuous attributes must be finite.
    """

    attributes = Param(
        Params._dummy(), "attributes", "the attribute names in slot order"
    )
    levels = Param(
        Params._dummy(), "levels", "each symbolic attribute's levels in index order"
    )
    withNulls = Param(
        Params._dummy(), "withNulls", "the symbolic attributes that had nulls"
    )
    classes = Param(Params._dummy(), "classes", "the labels of class 0 and class 1")

    @classmethod
    def of(
        cls,
        schema: RecordSchema,
        levels: InMemoryLevelDictionary,
        classes: Sequence[str],
    ) -> FeatureEncoder:
        return cls()._set(
            attributes=list(schema.attributes),
            levels={name: list(levels.levels[name]) for name in schema.symbolic},
            withNulls=sorted(levels.with_nulls),
            classes=list(classes),
        )

    def layout(self) -> FeatureLayout:
        levels = self.getOrDefault(self.levels)
        schema = RecordSchema(tuple(self.getOrDefault(self.attributes)), tuple(levels))
        with_nulls = frozenset(self.getOrDefault(self.withNulls))
        return FeatureLayout(schema, InMemoryLevelDictionary(levels, with_nulls))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = self.layout()
        passthrough_cols = [
            quoted(name) for name in dataset.columns if name not in layout.widths
        ]
        # MLlib stages don't support arbitrary column names, so alias the attributes by position.
        input_cols = {name: f"_input{i}" for i, name in enumerate(layout.widths)}
        df = layout.dictionary.index(dataset).selectExpr(
            *passthrough_cols,
            *[f"{quoted(name)} AS {column}" for name, column in input_cols.items()],
        )
        if layout.one_hot:
            index_cols = {name: f"{input_cols[name]}_index" for name in layout.one_hot}
            df = df.select(
                "*",
                *[
                    _with_nominal_metadata(
                        input_cols[name], column, layout.widths[name]
                    )
                    for name, column in index_cols.items()
                ],
            )
            input_cols |= {name: f"{input_cols[name]}_hot" for name in layout.one_hot}
            one_hot_encoder = OneHotEncoder(
                inputCols=list(index_cols.values()),
                outputCols=[input_cols[name] for name in index_cols],
                dropLast=False,
            )
            df = one_hot_encoder.fit(df).transform(df)
        df = VectorAssembler(
            inputCols=list(input_cols.values()), outputCol=FEATURES_COL
        ).transform(df)
        if LABEL not in dataset.columns:
            return df.select(*passthrough_cols, FEATURES_COL)
        target_expr = index_of(self.getOrDefault(self.classes), LABEL)
        return df.select(
            *passthrough_cols,
            FEATURES_COL,
            _with_nominal_metadata(target_expr, TARGET_COL, 2),
        )


def _with_nominal_metadata(expr: str, name: str, cardinality: int) -> Column:
    """Return a column with cardinality metadata, saving MLlib a pass over the data to infer it."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    return F.expr(expr).alias(name, metadata=metadata)
