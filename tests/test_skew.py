"""Data skew tests: results stay exact and a hot key with a third of the rows spans partitions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lockstep.operators.clusters import connected_components
from lockstep.operators.ordering import Timelines, with_rank
from lockstep.operators.skew import HotKeys, lookup_join
from lockstep.queries import deletions, streams
from tests.folders import WATERMARK, generate_edge_case_tables, write_folder
from tests.support import max_partition_fraction, values

pytestmark = pytest.mark.usefixtures("as_if_large")

MAX_PARTITION_FRACTION = 0.22


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how, hot_key):
    df = spark.range(6000).selectExpr(f"IF(id % 3 = 0, {hot_key}, id) AS key", "id")
    lookup = spark.range(3000).selectExpr("id AS key").groupBy("key").count()
    joined = lookup_join(df, lookup, "key", how)
    assert values(joined) == values(df.join(lookup, "key", how))
    assert max_partition_fraction(joined) < MAX_PARTITION_FRACTION


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(6000, numPartitions=40).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    joined = lookup_join(df, spark.range(9).selectExpr("id AS key", "id"), "key")
    assert max_partition_fraction(joined) < MAX_PARTITION_FRACTION


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(100_000), F.col("id") % 50)


@pytest.mark.parametrize(
    "order",
    [
        "IF(id = 0, -9223372036854775808, id * id)",
        "IF(id % 3 = 0, 3000, id)",
        "IF(id % 3 = 0, NULL, id % 100)",
        "4611686018427387904 + id * 300",
        "9007199254740992 - 3000 + id",
    ],
)
def test_rank_matches_unpartitioned_window(spark, order):
    df = spark.range(6000).withColumn("value", F.expr(order))
    ranked = with_rank(df, F.col("value"), "place")
    assert values(ranked) == values(
        df.select("*", F.rank().over(Window.orderBy("value")))
    )
    assert max_partition_fraction(ranked) < MAX_PARTITION_FRACTION


def test_timelines_match_standard_window_functions(spark, scratch):
    df = scratch.keep(
        spark.range(6000).selectExpr(
            "IF(id % 3 = 0, -1, id % 500) AS key",
            "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS time",
            "IF(id % 900 < 5, id, NULL) AS sparse",
        )
    )
    timelines = Timelines.of(df, "key", "time").with_previous("a", "sparse")
    result_df = timelines.with_next("b", "sparse").with_position("n").rows
    window = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = df.selectExpr(
        "time",
        f"lag(sparse) IGNORE NULLS {window}",
        f"lead(sparse) IGNORE NULLS {window}",
        f"row_number() {window}",
    )
    assert values(result_df, "time", "a", "b", "n") == values(expected_df)
    assert max_partition_fraction(result_df) < MAX_PARTITION_FRACTION


def test_connected_components_handles_long_chain_large_star_and_pairs(spark, scratch):
    chain = spark.range(120).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(1001, 4000).selectExpr("1000 AS a", "id AS b")
    pairs = spark.range(5000, 5020, 2).selectExpr("id + 1 AS a", "id AS b")
    labels = connected_components(chain.union(star).union(pairs).union(pairs), scratch)
    components = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [
        (0, 120, 121),
        (1000, 3999, 3000),
        *((n, n + 1, 2) for n in range(5000, 5020, 2)),
    ]
    assert values(components.drop("component")) == dict.fromkeys(expected, 1)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write edge-case tables skewed by a hot record ID, a heavily duplicated row and a shared email."""
    rng = random.Random(3)
    tables = generate_edge_case_tables(seed=3)
    for name in ("contact_feed", "company_feed", "contact_listing"):
        base_rows = tables[name][:3]
        for seq in range(20_000, 21_500):
            version = (WATERMARK + timedelta(seconds=rng.randrange(5000))).isoformat()
            template = rng.choice(base_rows)
            versions = dict.fromkeys(
                ["lastmodifieddate", "hs_lastmodifieddate"], version
            )
            overrides = {
                "seq": seq,
                "id": "hot",
                "properties": template["properties"] | versions,
            }
            tables[name].append(template | overrides)
    base_rows = list(tables["contacts"])
    for i in range(1100):
        created_at = WATERMARK + timedelta(seconds=rng.randrange(600))
        contact_overrides = {
            "id": f"n{i}",
            "email": "a@ash.example",
            "created_at": created_at,
        }
        tables["contacts"] += [
            rng.choice(base_rows) | contact_overrides,
            {"id": "hot", "is_deleted": True},
        ]
    return write_folder(tmp_path_factory.mktemp("skewed"), tables)
