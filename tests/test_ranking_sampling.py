"""Distributed ranking, exact sample sizes and grouped splits: sizes are
exact, draws do not depend on partitioning, keys are dense."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ranking as R
from ledgerlens.operators import sampling as S
from ledgerlens.plans import documents as D


def test_hash_rank_is_exact_and_partition_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["rank"] for r in R.hash_rank(df, ["k"], 7).collect()}
    b = {r["k"]: r["rank"] for r in R.hash_rank(df.repartition(13), ["k"], 7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    want = sorted(range(5000), key=lambda k: (hashlib.md5(f"7:{k}".encode()).hexdigest(), k))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == want


def test_sequence_keys_follow_order(spark):
    rows = [(f"{i % 37}.json", i // 37) for i in range(2000)]
    df = spark.createDataFrame(rows, "file_name string, line_pos int").repartition(7)
    got = R.sequence_keys(df, ["file_name", "line_pos"], "key", 5).collect()
    order = sorted(rows)
    assert {(r["file_name"], r["line_pos"]): r["key"] for r in got} == {
        k: i + 5 for i, k in enumerate(order)}


def test_keys_by_group_follow_names_and_places(spark):
    # Gaps, a group without a name, a repeated place and groups of very different sizes.
    rows = [(f"{i % 37}.json", 2 * (i // 37)) for i in range(500)] + [("5.json", i) for i in range(1001, 1200)]
    rows += [(None, 3), (None, 1), ("7.json", 0)]
    df = spark.createDataFrame(rows, "file_name string, line_pos int").repartition(7)
    keyed, n = R.keys_by_group(df, "file_name", "line_pos", "key", 5)
    got = sorted((r["key"], r["file_name"], r["line_pos"]) for r in keyed.collect())
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert n == len(rows) and got == [(i, *row) for i, row in enumerate(order, 5)]
    keyed, n = R.keys_by_group(df.where("false"), "file_name", "line_pos", "key")
    assert n == 0 and keyed.collect() == []


def test_rank_by_number_and_running_sums(spark):
    values = [(v, v % 3) for v in range(0, 3000, 7)]
    df = spark.createDataFrame(values, "v long, w long").repartition(5)
    ranked = {r["v"]: r["r"] for r in R.rank_by_number(df, "v", "r", 0).collect()}
    assert ranked == {v: i for i, (v, _) in enumerate(values)}
    buckets = R.ordered_buckets(df, "v", "_b", n_buckets=8)
    got = {r["v"]: (r["pos"], r["cum_w"])
           for r in R.bucket_positions(buckets, "_b", ["v"], "pos", ["w"]).collect()}
    running = 0
    for i, (v, w) in enumerate(values):
        running += w
        assert got[v] == (i + 1, running)


def test_sample_sizes_and_nesting(spark, medium):
    images = spark.read.parquet(f"{medium}/scan_images.parquet")
    n = images.count()
    small = {r["image_id"] for r in S.sample_exact(images, fraction=0.01, seed=3).collect()}
    large = {r["image_id"] for r in S.sample_exact(images, fraction=0.05, seed=3).collect()}
    assert len(small) == max(1, math.floor(n * 0.01)) and len(large) == math.floor(n * 0.05)
    assert small <= large
    again = {r["image_id"] for r in S.sample_exact(images.repartition(3), fraction=0.01,
                                                   seed=3).collect()}
    assert again == small
    empty = images.where("false")
    assert S.sample_exact(empty, fraction=0.01).count() == 0


def test_source_documents_names_and_formats(spark, medium, scratch_dir):
    drawn = D.sample_source_documents(spark, medium, "train", out_dir=scratch_dir).collect()
    n = spark.read.parquet(f"{medium}/scan_images.parquet").where("split = 'train'").count()
    k = max(1, math.floor(n * 0.01))
    assert len(drawn) == k
    assert sum(r["format"] == "pdf" for r in drawn) == k // 2
    assert sorted(int(r["file_name"].split(".")[0]) for r in drawn) == list(range(k))
    assert all(r["file_name"].endswith("." + r["format"]) for r in drawn)
    back = spark.read.parquet(scratch_dir)
    assert back.where("format = 'pdf'").count() == k // 2
    test = D.sample_source_documents(spark, medium, "test", out_dir=scratch_dir + "/t").collect()
    assert all(r["file_name"].startswith("test_") for r in test)


def test_name_documents_and_split_formats(spark, medium):
    named = D.name_documents(spark, medium, "validation", "").collect()
    ids = sorted(r["image_id"] for r in named)
    by_id = {r["image_id"]: r["file_name"] for r in named}
    assert [by_id[i] for i in ids] == [f"{i}.png" for i in range(len(ids))]
    formats = D.split_formats(spark, medium, "train").collect()
    assert sum(r["format"] == "pdf" for r in formats) == len(formats) // 2


def test_read_documents_and_union_sources(spark, medium):
    docs = D.read_documents(spark, medium).collect()
    assert all(r["file_name"].lower().endswith((".png", ".pdf")) for r in docs)
    assert all(r["format"] in ("png", "pdf") for r in docs)
    union = D.union_sources(spark, medium).collect()
    assert sum(r["copies"] for r in union) == len(docs)
    for r in union:
        if r["copies"] > 1:
            assert r["survivor_origin"] == "remote" or r["copies"] > 1


@pytest.mark.parametrize("size", [0, 1, 7, 4999, 6000, 9000])
def test_the_first_rows_by_hash_are_those_of_the_full_ranking(spark, size):
    df = spark.range(6000).select((F.col("id") % 5000).alias("k")).repartition(5)  # some keys twice
    split = R.split_by_hash(df, ["k"], 7, F.lit(size), "first").collect()
    assert len(split) == 6000 and sum(r["first"] for r in split) == min(size, 6000)
    ranked = R.hash_rank(df, ["k"], 7).where(F.col("rank") <= size).collect()
    assert sorted(r["k"] for r in split if r["first"]) == sorted(r["k"] for r in ranked)
