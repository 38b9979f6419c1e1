"""Test that shards are contiguous ranges of whole groups and minimize the maximum shard size."""

import random
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lockstep.llm import queries
from lockstep.llm.sharding import assign_shards, shard_bounds, write_shards
from lockstep.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import max_partition_fraction, plan


def optimal_max_shard_size(sizes, n_shards):
    offsets = list(accumulate(sizes, initial=0))
    best = offsets
    for _ in range(n_shards - 1):
        best = [
            min(max(best[split], end - offsets[split]) for split in range(i + 1))
            for i, end in enumerate(offsets)
        ]
    return best[-1]


@pytest.mark.parametrize(
    "n_shards, key_bits", [(1, 63), (3, 9), (8, 30), (8, 63), (200, 12)]
)
def test_shard_bounds_minimize_max_shard_size(spark, n_shards, key_bits):
    rng = random.Random(key_bits)
    keys = [rng.randrange(-(2**key_bits), 2**key_bits) for _ in range(90)]
    rows = [
        {"key": rng.choice(keys), "size": int(rng.paretovariate(0.9))}
        for _ in range(150)
    ]
    bounds = shard_bounds(
        create_small_dataframe(spark, rows, "key long, size long"), n_shards
    )
    group_sizes, shard_sizes = Counter(), Counter()
    for row in rows:
        group_sizes[row["key"]] += row["size"]
        shard_sizes[bisect_right(bounds, row["key"])] += row["size"]
    assert len(bounds) < n_shards
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        map(group_sizes.get, sorted(group_sizes)), n_shards
    )


def assert_groups_intact_and_slots_contiguous(rows, texts):
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row, text in zip(rows, texts, strict=True):
        assert row.size == len((text or "").encode()) + 1
        shards_by_text[text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_preserves_edge_case_rows(spark, scratch, tmp_path):
    texts = [
        *BLANK_TEXTS,
        None,
        "é" * 300_000,
        "twice",
        "twice",
        *(generate_prose(9, n) for n in range(30)),
    ]
    docs_df = make_documents_df(
        spark, texts, ids=[0, 1, 2, None, 4, 5, 5, *range(6, 36)]
    )
    write_shards(assign_shards(docs_df, scratch, n_shards=4), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(row.key == "mine" for row in rows)
    assert_groups_intact_and_slots_contiguous(rows, [row.text for row in rows])
    assert not assign_shards(docs_df.limit(0), scratch).collect()


def test_hot_key_gets_dedicated_shard_without_partition_skew(
    spark, scratch, as_if_large
):
    docs_df = spark.range(9000).selectExpr("id AS doc_id", "'text' AS text")
    group_key = F.expr("IF(doc_id BETWEEN 3000 AND 5999, 3000, doc_id)")
    sharded_df = assign_shards(docs_df, scratch, n_shards=7, group=group_key)
    counts = [
        count for _, count in sorted(sharded_df.groupBy("shard").count().collect())
    ]
    assert counts == [1000, 1000, 1000, 3000, 1000, 1000, 1000]
    assert max_partition_fraction(sharded_df) < 0.15


def test_query_balances_shards_without_python_udfs(spark, data_root, scratch):
    sharded_df = queries.shards(spark, str(data_root / "sf0.01"), scratch)
    assert not re.search("Python|Pandas|Arrow", plan(sharded_df))
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(data_root / "sf0.01", "documents")
    }
    rows = sorted(sharded_df.collect())
    assert_groups_intact_and_slots_contiguous(
        rows, [texts[doc_id] for doc_id in sorted(texts)]
    )
    assert all(
        row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode()) for row in rows
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.1 * sum(shard_sizes) / 8
