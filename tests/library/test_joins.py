import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from fitloom.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    anti_join,
    can_broadcast,
    semi_join,
    lookup_join,
    union_by_name,
)
from tests.comparison import assert_same_rows, values


def facts_and_table(session):
    skewed_key = when(col("id") % 2 == 0, 7).when(col("id") % 11 > 0, col("id") % 50)
    facts_df = session.range(0, 4000, 1, 8).withColumn("key", skewed_key)
    return facts_df, session.range(40).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("found")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_lookup_join_matches_builtin_join(request, session, how):
    facts_df, lookup_df = facts_and_table(request.getfixturevalue(session))
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df.toArrow(),
        facts_df.join(lookup_df, "key", how).select(joined_df.columns).toArrow(),
    )


def test_skewed_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark_without_broadcasts,
):
    session = spark_without_broadcasts.newSession()
    session.conf.set(BROADCAST_LIMIT_CONF_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    hot_key_df = (
        lookup_join(*facts_and_table(session), ["key"])
        .withColumn("task", spark_partition_id())
        .filter("key = 7")
    )
    assert max(values(hot_key_df.groupBy("task").count(), "count")) <= 2000 / 2


def test_can_broadcast_accounts_for_string_and_array_sizes(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONF_KEY, "5000")
    df = session.range(10)
    assert can_broadcast(df) and can_broadcast(df.limit(0))
    assert not can_broadcast(df.withColumn("text", repeat(lit("x"), 1000)))
    assert not can_broadcast(
        df.withColumn("numbers", array_repeat(lit(0).cast("bigint"), 100))
    )


def test_semi_and_anti_joins_filter_by_key(spark, table):
    keys_df = table("id bigint", [1, 1, 3, 9, None])
    assert values(semi_join(spark.range(4), keys_df, ["id"]), "id") == [1, 3]
    assert values(anti_join(spark.range(4), keys_df, ["id"]), "id") == [0, 2]


def test_union_by_name_fills_missing_columns_with_null(table):
    union_df = union_by_name([table("a int, b int", [(1, 2)]), table("b int", [2])])
    assert [tuple(row) for row in union_df.collect()] == [(1, 2), (None, 2)]
