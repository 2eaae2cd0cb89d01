import pytest
from pyspark.sql.functions import col, desc, lit, when

from fitloom.operators import splits
from tests.comparison import values

SAMPLERS = {
    "random": lambda df, seed: splits.random_split(df, ["id"], seed=seed).filter(
        "split = 'test'"
    ),
    "stratified": lambda df, seed: splits.stratified_split(
        df, ["id"], col("id") % 3, seed=seed
    ).filter("split = 'test'"),
    "sample": lambda df, seed: splits.sample_fraction(df, ["id"], 0.2, seed),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_seeded_sample_has_exact_size_and_is_independent_of_partitioning(spark, draw):
    df = spark.range(50_000)
    sampled_ids = values(draw(df, 1), "id")
    assert len(sampled_ids) == 10_000
    assert values(draw(df.orderBy(desc("id")).repartition(3), 1), "id") == sampled_ids
    assert len(set(sampled_ids) & set(values(draw(df, 2), "id"))) == pytest.approx(
        2000, rel=0.1
    )


@pytest.mark.parametrize(("count", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_random_split_rounds_test_size_up(spark, count, held_out):
    assert (
        splits.random_split(spark.range(count), ["id"]).filter("split = 'test'").count()
        == held_out
    )


def test_stratified_split_allocates_by_largest_remainder_then_lowest_stratum(
    spark_without_broadcasts,
):
    strata = lit([None, None, None, 1, 1, 2, 2, 3, 3, 4, 5])[col("id").cast("int")]
    df = spark_without_broadcasts.range(11).withColumn("stratum", strata)
    split_rows = splits.stratified_split(df, ["id"], "stratum").collect()
    assert len(split_rows) == 11 and {
        row.stratum for row in split_rows if row.split == "test"
    } == {None, 1, 2}


def test_out_of_range_fraction_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.random_split(spark.range(3), ["id"], 20)


def test_sample_distinct_handles_many_duplicates(spark):
    df = spark.range(20_000).select(
        when(col("id") < 30, col("id")).otherwise(-1).alias("x")
    )
    assert len(set(values(splits.sample_distinct(df, 20), "x"))) == 20
    assert splits.sample_distinct(df, 500).count() == 31


def test_stratified_folds_are_balanced_within_each_class(spark):
    df = spark.range(103).withColumn("rare", col("id") < 13)
    folds_df = splits.with_stratified_folds(df, ["id"], 4, ["rare"])
    assert values(folds_df.groupBy("rare", "fold").count(), "count") == [
        3,
        3,
        3,
        4,
        22,
        22,
        23,
        23,
    ]


def test_time_folds_leave_one_block_gap_on_both_sides():
    folds = splits.TimeFolds()
    assert [block for block in range(12) if folds.trains_on(0, block)] == list(
        range(3, 11)
    )
    assert [block for block in range(12) if folds.trains_on(5, block)] == list(
        range(1, 9)
    )
