"""Test that supervised models recover known patterns and that shared fits match independent fits."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from fitloom.ml.bagging import BaggedTrees
from fitloom.ml.blocks import RowBlocks, training_rows
from fitloom.ml.descent import gradient_descent
from fitloom.ml.ensembles import PerCategoryRegressor, VotingClassifier
from fitloom.ml.linear import LeastSquares, has_unique_fit, fit_elastic_net
from fitloom.ml.mllib import LogisticClassifier
from fitloom.ml.moments import compute_column_moments
from fitloom.ml.trees import ForestClassifier, ForestRegressor, TreeClassifier
from fitloom.operators.metrics import accuracy, rmse
from fitloom.runtime import checkpoint
from fitloom.sources.generated import make_noisy_polynomial, make_two_moons
from tests.comparison import values
from tests.conftest import physical_plan


@pytest.fixture(scope="module")
def moons(spark):
    """Return train and test DataFrames with two classes that are not linearly separable."""
    columns = ["row_no", "array(x1, x2) AS features", "int(y) AS label"]
    return [
        checkpoint(
            make_two_moons(spark, 600, seed=seed).selectExpr(*columns).coalesce(2)
        )
        for seed in (1, 2)
    ]


@pytest.fixture(scope="module")
def parabola(spark):
    df = make_noisy_polynomial(spark, 600, [2, 1, 0.5], (-3, 3), noise=0.1)
    columns = ["*", "array(x1) AS features", "y AS label", "int(row_no % 3) AS fold"]
    return checkpoint(df.selectExpr(*columns).coalesce(2))


def score(model, df, metric=accuracy):
    return model.transform(df).agg(metric("label", "prediction")).first()[0]


def test_block_sum_tree_reduces_many_partitions(spark):
    count, total = RowBlocks(spark.range(0, 5000, 1, 40)).sum(
        lambda block: (len(block["id"]), block["id"].sum())
    )
    assert (count, total) == (5000, sum(range(5000)))
    assert RowBlocks(spark.range(0)).sum(len) is None


def test_cached_block_sum_uses_spark_tree_reduce(spark, monkeypatch):
    depths, tree_reduce = [], RDD.treeReduce

    def tree_reduce_spy(rdd, reduce_fn, depth):
        depths.append(depth)
        return tree_reduce(rdd, reduce_fn, depth)

    monkeypatch.setattr(RDD, "treeReduce", tree_reduce_spy)
    for num_partitions in (2, 40):
        with RowBlocks.kept(spark.range(0, 30, 1, num_partitions)) as blocks:
            assert blocks.sum(lambda block: block["id"].sum()) == sum(range(30))
    assert depths == [1, 2]


def test_forest_is_independent_of_input_order_and_partitioning(moons):
    def fit_and_predict(df):
        with training_rows(df, ["row_no"]) as train_df:
            return values(
                ForestClassifier(max_depth=3).fit(train_df).transform(moons[1]),
                "prediction_probs",
                "row_no",
            )

    assert fit_and_predict(moons[0]) == fit_and_predict(
        moons[0].orderBy("features").repartition(5)
    )


def test_least_squares_handles_collinear_and_constant_features(parabola):
    df = parabola.withColumn("features", expr("array(x1, x1 * x1, 2 * x1, 0.1D)"))
    assert score(LeastSquares().fit(df), df, rmse) == pytest.approx(0.1, abs=0.01)
    assert not has_unique_fit(
        compute_column_moments(parabola, ["x1", col("x1") * 2, "y"])
    )
    assert not has_unique_fit(compute_column_moments(parabola, [lit(0.1), "y"]))


def test_gradient_descent_with_l2_converges_to_ridge_solution(parabola):
    moments = compute_column_moments(parabola, ["x1", "y"])
    *_, final_fit = gradient_descent([moments] * 500, [0.05] * 500, l2=2.0)
    ridge = fit_elastic_net(moments, l2=2.0)
    assert (final_fit.intercept, *final_fit.weights) == pytest.approx(
        (ridge.intercept, *ridge.weights)
    )


def test_training_partitioning_is_independent_of_core_count(spark, monkeypatch):
    def get_partition_assignments(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        with training_rows(spark.range(0, 9000, 1, num_cores), ["id"]) as train_df:
            return train_df.select("id", spark_partition_id()).collect()

    assert get_partition_assignments(2) == get_partition_assignments(16)


def test_node_id_caching_does_not_change_deep_forest_rmse(parabola, monkeypatch):
    estimator = ForestRegressor(trees=2)
    cached_model = estimator.fit(parabola)
    monkeypatch.setattr(
        "fitloom.ml.trees._DEEPEST_SENT_TO_TASKS", estimator.settings.max_depth
    )
    uncached_model = estimator.fit(parabola)
    assert (
        cached_model.settings.model.getCacheNodeIds()
        and not uncached_model.settings.model.getCacheNodeIds()
    )
    assert score(cached_model, parabola, rmse) == pytest.approx(
        score(uncached_model, parabola, rmse)
    )


def test_per_category_fit_repartitions_instead_of_coalescing(spark):
    plans = []

    class LeastSquaresSpy(LeastSquares):
        def _fit(self, df):
            plans.append(physical_plan(df.select("*")))
            return super()._fit(df)

    df = spark.range(0, 1000, 1, 10).selectExpr(
        "id % 50 = 0 AS rare", "array(double(id)) AS features", "id AS label"
    )
    PerCategoryRegressor(learner=LeastSquaresSpy(), column="rare").fit(df)
    assert len(plans) == 2 and all(
        "Exchange" in plan and "Coalesce" not in plan for plan in plans
    )


def test_missing_class_has_zero_probability(moons):
    df = moons[0].withColumn("label", col("label") * 2)
    model = LogisticClassifier(classes=3).fit(df)
    assert score(model, df) > 0.8
    assert model.transform(df).agg(F.max(col("prediction_probs")[1])).first()[0] == 0


def test_bagged_trees_outperform_single_tree(moons):
    train_df, test_df = moons
    single_score, bagged_score = (
        score(BaggedTrees(key=["row_no"], trees=num_trees).fit(train_df), test_df)
        for num_trees in (1, 60)
    )
    assert single_score < bagged_score and bagged_score > 0.95
    full_sample_tree = BaggedTrees(
        key=["row_no"], trees=1, rows_per_tree=1000, with_replacement=False
    )
    assert score(full_sample_tree.fit(train_df), train_df) == 1


def test_hard_voting_predicts_majority_vote(moons):
    estimators = [
        TreeClassifier(max_depth=depth, output=f"tree_{depth}") for depth in (1, 2, 6)
    ]
    predictions_df = (
        VotingClassifier(members=estimators, soft=False)
        .fit(moons[0])
        .transform(moons[1])
    )
    assert predictions_df.filter(
        "prediction != int(tree_1 + tree_2 + tree_6 >= 2)"
    ).isEmpty()


def test_per_category_regressor_routes_rows_to_matching_model(table):
    schema = "kind string, features array<double>, label double"
    train_df = table(
        schema,
        [
            (kind, [x], slope * x)
            for kind, slope in (("a", 2), ("b", -1))
            for x in (0.0, 1.0, 2.0)
        ],
    )
    model = PerCategoryRegressor(learner=LeastSquares(), column="kind").fit(train_df)
    test_df = table(
        schema,
        [(kind, [5.0], float(i)) for i, kind in enumerate(["a", "b", "new", None])],
    )
    assert values(model.transform(test_df), "prediction", "label") == pytest.approx(
        [10, -5, None, None]
    )
