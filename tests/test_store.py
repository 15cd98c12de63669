"""TableStore: staged replacement, partition swaps, recovery after a stop."""

import tempfile

from planforge.sources.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_reads_itself_and_keeps_foreign_versions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = TableStore(spark, root)
    first.replace("t", spark.createDataFrame([(1,), (2,)], "x int"))
    # A second store (another run) replaces it using the table itself as input.
    second = TableStore(spark, root)
    out = second.replace("t", second.read("t").selectExpr("x * 10 AS x"))
    assert rows(out) == [(10,), (20,)]
    retired = second._children(f"{root}/_retired")
    assert len(retired) == 1  # the version written by the first run is kept
    # Replacing its own version again deletes that version.
    second.replace("t", spark.createDataFrame([(3,)], "x int"))
    assert len(second._children(f"{root}/_retired")) == 1


def test_failed_write_leaves_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([(0,)], "x int").selectExpr("CAST(raise_error('boom') AS INT) AS x")
    try:
        store.replace("t", bad)
    except Exception:
        pass
    assert rows(store.read("t")) == [(1,)]


def test_stop_between_renames_is_finished_on_next_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    # Simulate a stop after the live folder was moved aside and before the
    # complete stage was moved in.
    stage = store._new_stage("t")
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{stage}/new")
    store._move(store.path("t"), f"{stage}/old")
    assert rows(TableStore(spark, root).read("t")) == [(2,)]


def test_partition_swap_touches_only_given_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    store.replace_partitions("p", spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "x int, b int"), "b")
    store.replace_partitions("p", spark.createDataFrame([(20, 1)], "x int, b int"), "b")
    assert rows(store.read("p")) == [(1, 0), (3, 2), (20, 1)]
    assert store.partitions("p") == ["b=0", "b=1", "b=2"]


def test_reading_after_every_rename_disturbs_no_save(spark, tmp_path):
    table = lambda *parts: spark.createDataFrame([*parts], "x int, b string")
    old, new = [(1, "A"), (2, "B"), (3, "7")], [(10, "A"), (20, "B"), (40, "8")]
    mixed = {"replace": new, "replace_partitions": sorted([*new, (3, "7")])}
    for kind, expected in mixed.items():
        store = TableStore(spark, str(tmp_path / kind))
        store.replace("t", table(*old), partition_by="b")
        move, seen = store._move, []

        def watched(src, dst):
            move(src, dst)
            seen.append(rows(TableStore(spark, store.root).read("t").selectExpr("x", "cast(b AS string)")))
            assert TableStore(spark, store.root).exists("t")

        store._move = watched
        if kind == "replace":
            store.replace("t", table(*new), partition_by="b")
        else:
            store.replace_partitions("t", table(*new), "b")
        assert len(seen) >= 2 and all(content in (sorted(old), expected) for content in seen)
        assert rows(TableStore(spark, store.root).read("t").selectExpr("x", "cast(b AS string)")) == expected


def test_a_stopped_swap_is_finished_by_a_save_that_reads_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.createDataFrame([(1, 0), (2, 1)], "x int, b int"), partition_by="b")
    stage = store._new_stage("t")
    spark.createDataFrame([(20, 1), (30, 2)], "x int, b int").write.partitionBy("b").parquet(f"{stage}/new")
    open(f"{stage}/_PARTITIONED", "w").close()
    again = TableStore(spark, store.root)
    assert again.partitions("t") == ["b=0", "b=1", "b=2"]
    again.replace("t", again.read("t").selectExpr("x + 1 AS x", "b"), partition_by="b")
    assert rows(again.read("t")) == [(2, 0), (21, 1), (31, 2)]
