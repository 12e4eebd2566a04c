"""Tests for small and large categorical level dictionaries and the resulting feature vectors."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler

from tests.awkward_tables import CATEGORY_LEVELS
from tests.support import assert_rows_equal
from trialworks.learning.data import LabelledRecords, learn_encodings
from trialworks.learning.features import FeatureEncoder
from trialworks.operators import levels, slots
from trialworks.operators.records import filter_complete_records
from trialworks.plans import records
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA
from trialworks.schema import RecordSchema
from trialworks.sources.catalog import CONNECTIONS, NEW_CONNECTIONS


@pytest.fixture(scope="module")
def stock_pipeline(spark, small_tables):
    """Fit a reference encoding with built-in MLlib stages, which each need a pass and a column."""
    train_df = CONNECTIONS.read(spark, small_tables)
    non_constant_cols = [
        name for name in SCHEMA.symbolic if train_df.select(name).distinct().count() > 1
    ]
    index_cols = {name: f"{name}_index" for name in SCHEMA.symbolic}
    one_hot_cols = {name: f"{name}_hot" for name in non_constant_cols}
    stages = [
        StringIndexer(
            inputCols=[*index_cols],
            outputCols=[*index_cols.values()],
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=[index_cols[name] for name in one_hot_cols],
            outputCols=[*one_hot_cols.values()],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[
                (index_cols | one_hot_cols).get(name, name)
                for name in SCHEMA.attributes
            ],
            outputCol="features",
        ),
        Normalizer(inputCol="features", outputCol="unit"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def entries(vectors_df):
    return [
        (key, slot, value)
        for key, vector in vectors_df.collect()
        for slot, value in enumerate(vector.toArray().tolist())
        if value != 0
    ]


def test_feature_vectors_match_mllib_pipeline(spark, small_tables, stock_pipeline):
    new_df = filter_complete_records(
        NEW_CONNECTIONS.read(spark, small_tables), SCHEMA
    ).distinct()
    expected = entries(stock_pipeline.transform(new_df).select("conn_id", "features"))
    (encoding,) = learn_encodings(CONNECTIONS.read(spark, small_tables), SCHEMA)
    encoded_df = encoding.encoder.transform(new_df).select("conn_id", "features")
    assert_rows_equal(entries(encoded_df), expected)
    assert_rows_equal(
        records.feature_vectors(spark, small_tables).drop("width"), expected
    )


def test_l2_normalization_matches_mllib_normalizer(spark, small_tables, stock_pipeline):
    train_df = filter_complete_records(CONNECTIONS.read(spark, small_tables), SCHEMA)
    expected = entries(stock_pipeline.transform(train_df).select("conn_id", "unit"))
    assert_rows_equal(
        records.l2_normalized_features(spark, small_tables).drop("norm"), expected
    )


def test_l2_normalization_avoids_overflow_and_skips_zero_vectors(spark):
    df = spark.createDataFrame(
        [(1, 3e300, -4e300), (2, 0.0, -0.0)], "id int, a double, b double"
    )
    layout = slots.FeatureLayout.learn(df, RecordSchema(("a", "b"), ()))
    normalized_df = slots.explode_normalized_vectors(
        slots.assemble_sparse_vectors(df, "id", layout)
    )
    assert_rows_equal(
        normalized_df.select("slot", "value", "norm"),
        [(0, 0.6, 5e300), (1, -0.8, 5e300)],
    )


@pytest.mark.parametrize(
    ("max_in_memory", "kind"),
    [(1000, levels.InMemoryLevelDictionary), (10, levels.DistributedLevelDictionary)],
)
def test_distributed_and_in_memory_dictionaries_assign_same_indices(
    spark, max_in_memory, kind
):
    high_cardinality_expr = (
        "if(id % 2 = 0, 'hot', if(id = 1, NULL, format_string('%04d', id))) AS many"
    )
    train_df = spark.range(1000).selectExpr(
        "id", high_cardinality_expr, "string(sign(id % 3)) AS few"
    )
    dictionary = levels.fit_level_dictionary(train_df, ["many", "few"], max_in_memory)
    assert isinstance(dictionary, kind)
    assert (dictionary.sizes, dictionary.with_nulls) == (
        {"many": 500, "few": 2},
        {"many"},
    )
    new_rows = [
        (1, "hot", "1.0"),
        (2, "0003", "0.0"),
        (3, "0999", None),
        (4, "new", "new"),
    ]
    assert_rows_equal(
        dictionary.index(
            spark.createDataFrame([*new_rows, (5, None, "1.0")], train_df.columns)
        ),
        [(1, 0, 0), (2, 1, 1), (3, 499, 2), (4, 500, 2), (5, 500, 0)],
    )


def test_reloaded_encoder_handles_special_column_names_and_levels(spark, output):
    schema = RecordSchema(("a.b c", "features", "same"), ("a.b c", "same"))
    rows = [(i, level, 2.0, "x", "yes") for i, level in enumerate(CATEGORY_LEVELS)]
    train_df = spark.createDataFrame(rows, f"id int, {schema.ddl}")
    learn_encodings(train_df, schema, ["no", "yes"])[0].encoder.save(output)
    encoded_rows = (
        FeatureEncoder.load(output).transform(train_df).orderBy("id").collect()
    )
    levels_by_slot = [*sorted(CATEGORY_LEVELS[:-1]), None]
    for level, row in zip(CATEGORY_LEVELS, encoded_rows, strict=True):
        one_hot = np.eye(len(CATEGORY_LEVELS))[levels_by_slot.index(level)]
        assert (row.features.toArray().tolist(), row.target) == (
            [*one_hot, 2.0, 0.0],
            1,
        )


def test_constant_attributes_have_no_active_one_hot_slot(spark):
    train_df = spark.createDataFrame([(1, "x"), (2, "x")], "id int, a string")
    layout = slots.FeatureLayout.learn(train_df, RecordSchema(("a",), ("a",)))
    assert slots.hot_slots(layout.dictionary.index(train_df), "id", layout).isEmpty()


def test_encodings_are_fitted_per_subset(spark):
    schema = RecordSchema(("a",), ("a",))
    rows = [(1, "x", "l"), (2, "y", "l"), (3, "y", "l"), (4, None, "l")]
    train_df = spark.createDataFrame(rows, f"id int, {schema.ddl}")
    encodings = learn_encodings(train_df, schema, subsets=["id <= 2", "id >= 2"])
    actual = [(e.n_rows, e.encoder.layout().dictionary) for e in encodings]
    assert actual == [
        (4, levels.InMemoryLevelDictionary({"a": ["y", "x"]}, frozenset("a"))),
        (2, levels.InMemoryLevelDictionary({"a": ["x", "y"]}, frozenset())),
        (3, levels.InMemoryLevelDictionary({"a": ["y"]}, frozenset("a"))),
    ]


def test_classes_are_two_most_frequent_labels_of_complete_records(spark):
    schema = RecordSchema(("a",), ())
    rows = [(1.0, label) for label in ("z", "z", "b", "a", None, None, None)] + [
        (None, "c")
    ] * 4
    train_df = spark.createDataFrame(rows, schema.ddl)
    assert LabelledRecords.among(train_df, schema).classes == ("z", "a")
    with pytest.raises(ValueError, match="two labels"):
        LabelledRecords.among(train_df.filter("label = 'z'"), schema)


def test_low_cardinality_levels_over_byte_limit_stay_distributed(spark, monkeypatch):
    monkeypatch.setattr("trialworks.operators.levels.MAX_BYTES_IN_MEMORY", 100)
    df = spark.range(3).selectExpr(
        "id", "repeat(string(id), 50) AS long", "'x' AS short"
    )
    dictionary = levels.fit_level_dictionary(df, ["long", "short"])
    assert dictionary.small == {"short"}
    assert_rows_equal(dictionary.index(df), [(0, 0, 0), (1, 1, 0), (2, 2, 0)])
