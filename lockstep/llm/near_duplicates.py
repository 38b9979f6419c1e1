"""Near-duplicate detection using bottom-k sketches with a single hash function.

1. Documents with identical shingle sets are deduplicated into one set.
2. Near-duplicate sets share most of their sketch, so a set whose first few values are mostly unique
   is pruned. The remaining *candidates* are added to the inverted index only under their rarer
   values (prefix filtering), which keeps boilerplate out of the posting lists.
3. Candidates that share a posting list are grouped into *tiles* of bounded size. Within a tile,
   pairs are filtered by the sketch of their union and verified on the full sets, and only a
   spanning forest is returned.
4. The first pass tiles each neighbourhood separately, which connects a large cluster of near
   duplicates in linear work. The second covers all remaining pairs that share a posting list but
   belong to different components.

Posting lists are never truncated and pairs are never materialised. Work is quadratic only among
texts that share over half their shingles without being near duplicates, and is then distributed
across many tiles.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm.analysis import with_analysis
from lockstep.llm.bottom_k import SimilarityConfig
from lockstep.llm.rows import LookupTable, nest_row, unnest_row
from lockstep.operators.clusters import connected_components
from lockstep.operators.skew import HotKeys, lookup_join
from lockstep.scratch import Scratch

# To bound memory, a block holds fewer sets when they average more shingles than this.
_SHINGLES_PER_SLOT = 4096
# Sketch size used to prune most documents. Only these values are shuffled for the whole corpus.
_SCREENING_VALUES = 40
_SKETCH_SCHEMA = "digest binary, n_shingles long, sketch array<long>"


def find_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Rows with null text, no words or a null id match nothing. A row with a
    null id has a null ``component_id`` and is kept. Duplicate rows get identical results, other
    columns are ignored, and empty input returns an empty DataFrame. Each task compares about two
    blocks of ``block_size`` sets.
    """
    return (
        _NearDuplicateSearch(scratch, similarity, block_size)
        .leaders(docs)
        .select(
            "doc_id",
            "n_shingles",
            F.col("leader.doc_id").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Deduplicate documents, keeping one copy of the row with the smallest id in each cluster.

    Rows with no words or a null id belong to no cluster and are retained.
    """
    key_cols = ["doc_id", "text_hash"]
    duplicates = LookupTable.keep(
        _NearDuplicateSearch(scratch, similarity, block_size)
        .leaders(docs)
        .groupBy(*key_cols, (F.struct(*key_cols) == F.col("leader")).alias("leads"))
        .count()
        .where("NOT leads OR count > 1")
        .drop("count"),
        scratch,
    )
    df = nest_row(docs).select(
        "row", "row.doc_id", F.xxhash64("row.text").alias("text_hash")
    )
    df = duplicates.join_to(df, key_cols, "left")
    deduplicated = df.where("leads IS NULL")
    if not duplicates.rows.where("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            df.where("leads").dropDuplicates(key_cols)
        )
    return unnest_row(deduplicated)


def _min_sketch_overlap(similarity: SimilarityConfig) -> Column:
    """Return the minimum number of sketch values a set shares with any of its near duplicates.

    If their union fits in a sketch, the overlap is their full intersection. Otherwise it is the
    larger of the statistical bound and the sketch size minus their maximum symmetric difference.
    """
    k = similarity.sketch_size
    percent = similarity.percent
    return F.expr(
        f"least((n_shingles * {percent} + 99) DIV 100, greatest({similarity.least_shared}, "
        f"{k} - n_shingles * {100 - percent} DIV {percent}))"
    )


def _count_unshared_values(sketches: DataFrame) -> DataFrame:
    """Count the sketch values unique to each ``set_id``, omitting sets that have none."""
    return (
        sketches.select("set_id", F.explode("sketch").alias("value"))
        .groupBy("value")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .where("holders = 1")
        .groupBy("set_id")
        .count()
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    scratch: Scratch
    similarity: SimilarityConfig
    block_size: int

    def leaders(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, text_hash, n_shingles, leader`` for each row.

        ``leader`` holds the ``doc_id`` and ``text_hash`` of the cluster's representative.
        """
        texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        prefilter = replace(self.similarity, sketch_size=_SCREENING_VALUES)
        sketches = self.scratch.keep(
            with_analysis(texts, prefilter.sketch, _SKETCH_SCHEMA, "text")
            .drop("text")
            .withColumn("row_no", F.monotonically_increasing_id())
        )
        is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
        doc_key = F.struct("doc_id", "text_hash")
        grouped = sketches.where(is_eligible).groupBy("digest", "n_shingles")
        set_id = F.min("row_no").alias("set_id")
        sets = self.scratch.keep(grouped.agg(set_id, F.min(doc_key).alias("first")))

        unshared = _count_unshared_values(
            grouped.agg(set_id, F.first("sketch").alias("sketch"))
        )
        n_shared = F.least("n_shingles", F.lit(prefilter.sketch_size)) - F.zeroifnull(
            "count"
        )
        candidate_sets = sets.join(unshared, "set_id", "left").where(
            n_shared >= _min_sketch_overlap(prefilter)
        )
        candidates = self._read_suspects(texts, candidate_sets)
        components = self._components(candidates, self._inverted_lists(candidates))

        members = self.scratch.keep(sets.join(components, "set_id"))
        leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
        assignments = lookup_join(members, leaders, "component").select(
            "digest", "leader"
        )
        leaders_by_digest = sets.select("digest", "first").join(
            assignments, "digest", "left"
        )
        keyed_docs = sketches.select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.when(is_eligible, F.col("digest")).alias("digest"),
        )
        return lookup_join(keyed_docs, leaders_by_digest, "digest").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.coalesce("leader", "first", doc_key).alias("leader"),
        )

    def _read_suspects(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``set_id, n_shingles``, the full ``sketch`` and one ``text`` per candidate set."""
        lookup = LookupTable.keep(sets.select("first.*", "set_id"), self.scratch)
        matched = lookup.join_to(texts, ["doc_id", "text_hash"], "inner").select(
            "set_id", "text"
        )
        sketches = with_analysis(
            matched.distinct(), self.similarity.sketch, _SKETCH_SCHEMA, "text"
        )
        return self.scratch.keep(sketches.drop("digest"))

    def _inverted_lists(self, candidates: DataFrame) -> DataFrame:
        """Build ``value, set_id, n_shingles`` postings in which near duplicates share a value.

        If a match requires n shared values, each set can omit its n - 1 most frequent values.
        """
        postings = candidates.select(
            "set_id", "n_shingles", F.explode("sketch").alias("value")
        )
        shared_values = postings.groupBy("value").count().where("count > 1")
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("count"), "value"
        )
        return self.scratch.keep(
            lookup_join(postings, shared_values, "value", "inner")
            .withColumn("place", F.row_number().over(frequency_window))
            .where(F.col("place") >= _min_sketch_overlap(self.similarity))
            .select("value", "set_id", "n_shingles")
        )

    def _components(self, candidates: DataFrame, postings: DataFrame) -> DataFrame:
        """Return ``set_id, component`` for every set that shares a posting list with another."""
        hot_keys = HotKeys.find(postings, "value")
        # A set's anchor is the minimum set id hash across its posting lists. Near duplicates
        # usually share an anchor, and longer lists are more likely to supply it.
        min_hashes = (
            postings.groupBy("value")
            .agg(F.min(F.xxhash64("set_id")).alias("head"), F.count("*").alias("size"))
            .where("size > 1")
        )
        anchors = self.scratch.keep(
            lookup_join(postings, min_hashes, "value", "inner", hot_keys)
            .groupBy("set_id", "n_shingles")
            .agg(F.min("head").alias("anchor"))
        )
        first_pass = self._link(candidates, self._neighbourhood_tiles(anchors))

        # Give each large component its own group (``team``) to avoid comparing its members again.
        large_components = (
            first_pass.groupBy("component")
            .count()
            .where(F.col("count") > self.block_size)
        )
        members = lookup_join(
            first_pass, large_components, "component"
        ).withColumnRenamed("node", "set_id")
        groups = self.scratch.keep(
            anchors.join(members, "set_id", "left").selectExpr(
                "set_id",
                "coalesce(component, set_id) AS label",
                "IF(count IS NULL, anchor, component) AS team",
            )
        )
        second_pass = self._link(
            candidates, self._remaining_tiles(postings.join(groups, "set_id"), hot_keys)
        )
        return lookup_join(
            groups, second_pass.withColumnRenamed("node", "label"), "label"
        ).selectExpr("set_id", "coalesce(component, label) AS component")

    def _blocks(self, condition: str = "true") -> Column:
        """Return an aggregate for the number of blocks needed by sets matching ``condition``."""
        slots_sql = (
            f"sum(IF({condition}, greatest(1, n_shingles / {_SHINGLES_PER_SLOT}), 0))"
        )
        return F.expr(f"ceil({slots_sql} / {self.block_size})")

    def _neighbourhood_tiles(self, anchors: DataFrame) -> DataFrame:
        """Assign one tile per anchor, hashing oversized groups twice into overlapping blocks."""
        block_counts = anchors.groupBy("anchor").agg(self._blocks().alias("blocks"))
        return (
            lookup_join(anchors, block_counts, "anchor", "inner")
            .withColumn(
                "deal", F.expr("explode(IF(blocks > 1, array(1, 2), array(1)))")
            )
            .selectExpr(
                "xxhash64(anchor, deal, pmod(xxhash64(set_id, deal), blocks)) AS tile",
                "set_id",
                "set_id AS label",
            )
        )

    def _remaining_tiles(self, postings: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Build tiles covering all pairs of sets that share a posting list but not a label.

        Pairing groups (``team``) instead of sets means that two sets are compared once, regardless
        of how many posting lists they share.
        """
        label_ranges = postings.groupBy("value", F.col("team").alias("other")).agg(
            F.min("label").alias("least"), F.max("label").alias("most")
        )
        comparisons = self.scratch.keep(
            lookup_join(postings, label_ranges, "value", "inner", hot_keys)
            .where("label <> least OR label <> most")
            .select("set_id", "n_shingles", "label", "team", "other")
            .distinct()
        ).withColumns(
            {"low": F.least("team", "other"), "high": F.greatest("team", "other")}
        )
        block_counts = comparisons.groupBy("low", "high").agg(
            self._blocks("team = low").alias("low_blocks"),
            self._blocks("team = high").alias("high_blocks"),
        )
        block_id = F.expr(
            "xxhash64(team, pmod(xxhash64(set_id), IF(team = low, low_blocks, high_blocks)))"
        )
        other_block_id = F.xxhash64("other", "block")
        explode_blocks_sql = (
            "explode(sequence(0, IF(team = low, high_blocks, low_blocks) - 1))"
        )
        tile = F.xxhash64(
            F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
        )
        return (
            lookup_join(comparisons, block_counts, ["low", "high"], "inner")
            .withColumn("block", F.expr(explode_blocks_sql))
            .select(tile.alias("tile"), "set_id", "label")
        )

    def _link(self, candidates: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compare sets within each tile and map each matched label (``node``) to a ``component``."""
        similarity = self.similarity

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            shingle_sets = [
                similarity.shingle_set(text.as_py()) for text in tile["text"]
            ]
            merged_labels = similarity.merge_labels(shingle_sets, labels)
            nodes, indices = np.unique(labels, return_index=True)
            return pa.table({"a": nodes, "b": merged_labels[indices]})

        tiled_texts = tiles.join(
            candidates.select("set_id", F.col("text").cast("binary")), "set_id"
        )
        edges = tiled_texts.groupBy("tile").applyInArrow(
            build_spanning_forest, "a long, b long"
        )
        return connected_components(edges, self.scratch)
