"""Generic operators: fresh ids, top-k, snapshot merges, batch claims."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

from pyspark.sql import functions as F

from worklens.operators.ids import assign_ids, next_id
from worklens.operators.topk import top_k
from worklens.operators.writes import insert_ignore, update_rows, upsert_add


def test_assign_ids_dense_unique_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    out = assign_ids(df, "seq", 100, "new_id", ranges=13).orderBy("seq").collect()
    assert [r["new_id"] for r in out] == list(range(100, 5100))


def test_assign_ids_spreads_clustered_keys(spark):
    from worklens.operators.ids import range_of
    # 99 % of the keys lie in a thousandth of the span.
    keys = [*range(9900), *range(10**7, 2 * 10**7, 10**5)]
    df = spark.createDataFrame([(key,) for key in keys], "seq long")
    out = assign_ids(df, "seq", 1, "new_id", ranges=20)
    assert [r["new_id"] for r in out.orderBy("seq").collect()] == list(range(1, 10001))
    cuts = df.agg(F.percentile_approx("seq", [i / 20 for i in range(1, 20)], 200)).first()[0]
    sizes = [r["count"] for r in df.groupBy(range_of(F.col("seq"), cuts).alias("range")).count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 2 * 10000 / 20


def test_range_of_counts_the_bounds_up_to_a_key(spark):
    from worklens.operators.ids import range_of
    for bounds in ([], [5], [1, 4, 9], list(range(0, 40, 3))):
        found = spark.range(-2, 45).select("id", range_of(F.col("id"), bounds).alias("at")).collect()
        assert all(row["at"] == sum(bound <= row["id"] for bound in bounds) for row in found)


def test_assign_ids_empty(spark):
    df = spark.createDataFrame([], "seq long")
    assert assign_ids(df, "seq", 5, "new_id").count() == 0
    assert next_id(df.withColumnRenamed("seq", "id"), "id") == 0


def test_top_k_per_key_with_tie_break(spark):
    df = spark.createDataFrame([(1, 10, 3), (1, 11, 3), (1, 12, 5), (2, 20, 1)], "k long, id long, v long")
    out = top_k(df, ["k"], [F.col("v").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r["k"], r["rank"], r["id"]) for r in out) == [(1, 1, 12), (1, 2, 10), (2, 1, 20)]


def test_insert_ignore_keeps_stored_and_earliest(spark):
    target = spark.createDataFrame([(1, 1, "a")], "m long, u long, v string")
    rows = spark.createDataFrame([(1, 1, "b"), (2, 1, "d"), (2, 1, "c")], "m long, u long, v string")
    out = {(r["m"], r["u"]): r["v"] for r in insert_ignore(target, rows, ["m", "u"], [F.col("v")]).collect()}
    assert out == {(1, 1): "a", (2, 1): "c"}


def test_upsert_add_and_update_rows(spark):
    target = spark.createDataFrame([(1, 5)], "k long, n long")
    out = {r["k"]: r["n"] for r in upsert_add(target, spark.createDataFrame([(1, 2), (2, 3)], "k long, n long"),
                                                 ["k"], ["n"]).collect()}
    assert out == {1: 7, 2: 3}
    stored = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k long, name string, touched int")
    patches = spark.createDataFrame([(1, 1, "x"), (1, 2, None), (2, 1, "b")], "k long, seq long, name string")
    got = {r["k"]: (r["name"], r["touched"]) for r in
           update_rows(stored, patches, ["k"], ["name"], touched="touched", touched_value=1).collect()}
    assert got == {1: (None, 1), 2: ("b", 0)}


def test_cluster_conf_scales_partitions():
    from worklens.session import cluster_conf
    small, big = cluster_conf(1 << 20, 8), cluster_conf(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
