"""Joins and rankings match plain Spark results while avoiding partition skew from hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corate.operators import ratings, recommend
from corate.operators.neighbors import fit_neighborhood
from corate.plans import joins, ranking, sizes
from corate.plans.parallel import expand_positions
from corate.plans.scratch import materialize
from corate.plans.sizes import fits_broadcast
from corate.sources import filesystem
from tests.support import get_query_plan, rows, setting

N_FACT_ROWS = 60_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table in which a third of the rows are identical and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END")
    return materialize(
        spark.range(N_FACT_ROWS).select(
            key.alias("key"), F.expr("if(id % 3 = 0, 0, id)").alias("fact")
        )
    )


@pytest.fixture(scope="module")
def table(spark):
    """Build a lookup table whose join key has a narrower type than the fact table's, so it hashes differently."""
    return materialize(
        spark.range(0, N_FACT_ROWS, 2).selectExpr("int(id) AS key", "-id AS value")
    )


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and AQE so each shuffle partition runs as its own task."""
    with (
        setting(spark, BROADCAST_THRESHOLD_KEY, "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def largest_partition_fraction(df):
    partition_sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def compute_checksum(df):
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(shuffled, facts, table, how, capsys):
    joined_df = joins.lookup_join(facts, table, "key", how)
    assert "_salt" in get_query_plan(joined_df, capsys)
    assert joined_df.columns == facts.join(table, "key", how).columns
    assert compute_checksum(joined_df) == compute_checksum(
        facts.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_with_small_fact_table_and_large_lookup_table(
    spark, table, how, monkeypatch
):
    small_df = materialize(
        spark.createDataFrame([(2,), (2,), (3,), (None,)], "key bigint")
    )
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 20_000)
    assert fits_broadcast(small_df) and not fits_broadcast(table)
    assert rows(joins.lookup_join(small_df, table, "key", how)) == rows(
        small_df.join(table, "key", how)
    )


def test_lookup_join_distributes_hot_keys_with_duplicate_rows(shuffled, facts, table):
    assert largest_partition_fraction(facts.join(table, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(joins.lookup_join(facts, table, "key", "left"))
        < 1 / 4
    )


def test_many_to_many_join_salts_keys_skewed_on_both_sides(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(joins, "SAMPLE_RATE", 1.0)
    left_df, right_df = (
        spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = joins.many_to_many_join(left_df, right_df, "key")
    assert compute_checksum(joined_df) == compute_checksum(
        left_df.join(right_df, "key")
    )
    assert largest_partition_fraction(joined_df) < 1 / 5


def test_facts_are_not_repartitioned_by_skewed_column(spark, facts, capsys):
    small_df = materialize(spark.range(5).toDF("key"))
    assert "hashpartitioning" not in get_query_plan(
        joins.many_to_many_join(facts, small_df, "key", then_by="fact"), capsys
    )
    balanced_df = facts.where("fact > 0")
    assert "hashpartitioning(fact" in get_query_plan(
        joins.many_to_many_join(balanced_df, small_df, "key", then_by="fact"), capsys
    )


def test_size_estimate_uses_row_count_and_row_width(table):
    assert fits_broadcast(table.where("key < 5")) and fits_broadcast(
        table.groupBy("key").count()
    )
    assert fits_broadcast(
        table.selectExpr("string(key)", "array(struct(key, 'text'))", "map(key, null)")
    )
    for large_expr in (
        "explode(sequence(0, key))",
        "repeat('x', key)",
        "sequence(1, 200)",
        "array(struct(space(2000)))",
    ):
        assert not fits_broadcast(
            table.limit(25_000).selectExpr(f"{large_expr} AS value")
        )


def test_highly_compressed_tables_are_not_broadcast_or_sent_to_one_task(spark, capsys):
    pairs_df = materialize(
        spark.range(3_000_000).selectExpr(
            "id div 2000 AS user_id", "id % 2000 AS item_id"
        )
    )
    single_user_df = materialize(
        spark.range(3_000_000).selectExpr("1L AS user_id", "id % 10 AS item_id")
    )
    assert (
        sum(
            filesystem.size(spark, file)
            for df in (pairs_df, single_user_df)
            for file in df.inputFiles()
        )
        < 2**20
    )
    assert not fits_broadcast(pairs_df) and not joins.is_balanced(
        single_user_df, "user_id"
    )
    assert "SortMergeJoin" in get_query_plan(
        joins.lookup_join(single_user_df, pairs_df, pairs_df.columns), capsys
    )


@pytest.mark.parametrize(
    "team", ["if(id % 3 > 0, 0, id % 50)", "id % 500"], ids=["hot", "even"]
)
def test_group_ranking_is_distributed_across_partitions(spark, shuffled, team):
    df = spark.range(30_000).selectExpr(
        f"{team} AS team", "hash(id) % 100 AS points", "id"
    )
    order_by = [F.desc("points"), "id"]
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "100k"):
        ranked_df = ranking.rank_within(df, ["team"], order_by, "place")
        assert rows(ranked_df) == rows(expected_df)
        # The filter prevents the optimiser from pruning the otherwise unused rank column.
        assert largest_partition_fraction(ranked_df.where("place > 0")) < 1 / 3
    for k in (3, 2000):
        assert rows(ranking.top_k(df, ["team"], order_by, k, "place")) == rows(
            expected_df.where(F.col("place") <= k)
        )


def test_number_rows_follows_global_sort_order(spark, shuffled):
    numbered_df, count = ranking.number_rows(spark.range(1000), [F.desc("id")], "place")
    assert (count, rows(numbered_df)) == (
        1000,
        [(row_id, 1000 - row_id) for row_id in range(1000)],
    )


def test_expand_positions_distributes_large_range_across_partitions(spark, shuffled):
    lengths_df = spark.createDataFrame(
        [(1_000_000,), (0,), (-1,), (None,)], "length int"
    )
    positions_df = expand_positions(lengths_df, F.col("length"), "position").select(
        "position"
    )
    assert compute_checksum(positions_df) == compute_checksum(spark.range(1, 1_000_001))
    assert largest_partition_fraction(positions_df) < 1 / 5


def test_user_means_uses_predicate_pushdown_and_partial_aggregation(
    odd_ratings, capsys
):
    plan = get_query_plan(ratings.user_means(odd_ratings), capsys)
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)]"
        in plan
    )
    assert "partial_avg" in plan


def test_recommend_with_evidence_uses_single_shuffle(odd_ratings, capsys):
    plan = get_query_plan(
        recommend.recommend_with_evidence(fit_neighborhood(odd_ratings)), capsys
    )
    assert plan.count("hashpartitioning") == 1
    assert "squares" not in plan and "NestedLoop" not in plan


def test_small_top_k_applies_partial_limit_before_shuffle(facts, capsys):
    assert "row_number(), 5, Partial" in get_query_plan(
        ranking.top_k(facts, ["key"], ["fact"], 5, "place"), capsys
    )
