"""Group near-duplicate documents with HyperMinHash and keep one document per group.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. LSH banding of each node's registers buckets it with its candidate matches. Buckets with the same
   leader are merged, so duplicates that agree in most bands are compared once, not once per band.
3. Each node is compared with the leaders of its buckets. This linear step connects most groups.
4. In buckets that still contain several components, nodes outside the largest are compared with
   all others, so no edge is missed because of an unrepresentative leader.
5. If those nodes overflow one tile, as with many pages built from one template, step 4 would be
   quadratic. Instead they are rebucketed by their rarest shingles and go through steps 3 and 4 again.
   An exact prefix filter excludes pages with too much unique content to match.

Comparisons run in tiles of bounded size, regardless of bucket size. Candidate pairs are pruned by
the sketches' Jaccard estimate and a count of unshared shingles, then verified against the full sets.
Each tile returns only the edges that merge two components, never all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    apply_text_udf,
    iter_text_slices,
    make_struct_array,
)
from holdfast.llm.components import connected_components, merge_components
from holdfast.llm.grouping import (
    document_key,
    salted_join,
    add_salt,
    collect_salt_bitmask,
    join_by_document_key,
)
from holdfast.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    Sketches,
    build_shingle_sets,
    compute_sketches,
)
from holdfast.session import materialize, checkpoint_by_key

# Maximum number of buckets merged via a literal map in the plan. The rest are merged after the join.
_MERGED_EARLY = 1024

# Maximum number of shingles ranked via a list shipped to the tasks. The rest are ranked via a join.
_MAX_COMMON_SHINGLES = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match when their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent` percent. LSH banding misses a pair exactly at that threshold with probability
    at most `max_miss_rate`. Each side of a tile holds about `tile_rows` documents, or fewer if they
    reach about `tile_shingles` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss_rate: float = 1e-5
    tile_rows: int = 256
    tile_shingles: int = 2**20

    @property
    def band_registers(self) -> int:
        """Largest number of registers per band that satisfies `max_miss_rate`."""
        threshold = self.min_percent / 100
        widths = range(1, NUM_BUCKETS + 1)
        valid_widths = (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_BUCKETS // w) <= self.max_miss_rate
        )
        return max(valid_widths, default=1)

    @property
    def least_estimate(self) -> float:
        """Minimum Jaccard estimate for a pair to be verified: five standard errors below the threshold."""
        threshold = self.min_percent / 100
        return threshold - 5 * math.sqrt(threshold * (1 - threshold) / NUM_BUCKETS)


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Documents that match directly or transitively form a connected component. The document with the
    smallest id is kept, and its id is the component id. Null ids sort last, and different texts with
    the same id are ordered by hash. A text with no words matches nothing. Rows with the same id and
    text are treated as one document and get the same result. Empty input gives empty output. Texts
    are compared in full regardless of length, and other columns are ignored.
    """
    return _assign_groups(documents, similarity).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document that `find_duplicate_groups` keeps."""
    key_counts = _assign_groups(documents, similarity).groupBy("key", "first").count()
    is_kept = col("key") == col("first")
    affected_keys = materialize(key_counts.filter(~is_kept | (col("count") > 1)))
    unaffected_rows = join_by_document_key(
        documents, affected_keys.select("key"), document_key(), "left_anti"
    )
    repeated_keys = affected_keys.filter(is_kept).select("key")
    repeated_rows = join_by_document_key(
        documents, repeated_keys, document_key(), "left_semi"
    )
    deduplicated_rows = repeated_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected_rows.unionByName(deduplicated_rows).select("row.*")


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, `n_shingles` and the smallest key in its component (`first`)."""
    profiles = materialize(_build_profiles(documents, similarity))
    nodes = materialize(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            first("registers").alias("registers"),
            collect_salt_bitmask(),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labelled_nodes = add_salt(
        _with_component(nodes, _find_components(documents, nodes, similarity)), "node"
    )
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("key").alias("first"), collect_salt_bitmask()
    )
    groups_by_digest = salted_join(labelled_nodes, representatives, "component").select(
        "digest", "first", "salts"
    )

    non_empty_docs = salted_join(profiles, groups_by_digest, "digest").select(
        "key", "n_shingles", "first"
    )
    empty_docs = profiles.filter(col("n_shingles") == 0)
    return non_empty_docs.union(
        empty_docs.select("key", "n_shingles", col("key").alias("first"))
    )


def _build_profiles(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_profiles(texts: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        return make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            registers=pa.array(
                [sketch.tobytes() for sketch in compute_sketches(shingle_sets)]
            ),
        )

    profile = apply_text_udf(
        compute_profiles, "n_shingles bigint, digest binary, registers binary", "text"
    )
    keyed_profiles = documents.select(document_key(), profile.alias("profile"))
    return add_salt(keyed_profiles.select("key", "profile.*"), "key")


def _find_components(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize(
        _merge_buckets_by_leader(_assign_lsh_buckets(nodes, similarity))
    )
    node_details = _attach_texts(nodes, members, documents)

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(node_details, "node").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: _link(tile, similarity), "node bigint, other bigint"
        )

    components = connected_components(
        find_edges(_assign_leader_tiles(members, similarity))
    )
    split = materialize(
        _filter_multi_component_buckets(
            members.withColumn("may_be_smaller", lit(True)), components
        )
    )
    is_oversized = _num_shards(col("probe_load"), similarity) > 1
    prefix_components = components.limit(0)
    if not split.filter(is_oversized).isEmpty():
        overflow_nodes = node_details.join(
            split.filter(is_oversized), "node", "left_semi"
        )
        prefix_members = materialize(_assign_prefix_buckets(overflow_nodes, similarity))
        tile_assignments = _assign_leader_tiles(
            _merge_buckets_by_leader(prefix_members), similarity
        )
        prefix_components = connected_components(
            find_edges(_with_component(tile_assignments, components))
        )
        unresolved = _filter_multi_component_buckets(
            prefix_members, merge_components(components, prefix_components)
        )
        split = split.filter(~is_oversized).union(unresolved)
    probe_edges = find_edges(_assign_probe_tiles(split, similarity))
    return merge_components(
        components, connected_components(prefix_components.union(probe_edges))
    )


def _attach_texts(
    nodes: DataFrame, members: DataFrame, documents: DataFrame
) -> DataFrame:
    """Attach a text to each node that shares a bucket, checkpointed by node to avoid reshuffling in joins."""
    candidates = materialize(nodes.join(members.select("node").distinct(), "node"))
    texts = join_by_document_key(
        documents.select("doc_id", "text"),
        candidates.select("key", "node"),
        document_key(),
        "inner",
    )
    node_texts = texts.select("node", "row.text").dropDuplicates(["node"])
    sketches = candidates.select("node", "n_shingles", "registers")
    return checkpoint_by_key(node_texts.join(sketches, "node"), "node")


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and shared LSH bucket, with the bucket's `leader` and `bucket_load`.

    The largest buckets are merged by leader before the explode, so a large group of duplicates goes
    through the join a few times rather than once per band. The leader is the smallest node id, which
    is also how components are labelled, so edges to it need no extra pass to be reversed.
    """
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize

    def hash_band(band: Column) -> Column:
        return xxhash64(band, substring("registers", band * band_bytes + 1, band_bytes))

    def explode_buckets(buckets: Column) -> DataFrame:
        exploded_bucket = explode(buckets).alias("bucket")
        return add_salt(
            nodes.select("node", exploded_bucket, _node_load(similarity)), "node"
        )

    bands = sequence(lit(0), lit(NUM_BUCKETS // similarity.band_registers - 1))
    node_buckets = transform(bands, hash_band)
    bucket_stats = (
        explode_buckets(node_buckets)
        .groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("leader"),
            F.sum("load").alias("bucket_load"),
            collect_salt_bitmask(),
        )
    )
    shared_buckets = materialize(bucket_stats.filter(col("size") > 1))
    is_large = col("size") > similarity.tile_rows
    # Set every salt bit for large buckets, since they must also match nodes of buckets merged into them.
    salts = when(is_large, lit(-1)).otherwise(col("salts"))
    salted = explode_buckets(
        _merge_largest_buckets(node_buckets, shared_buckets.filter(is_large))
    )
    return salted_join(
        salted, shared_buckets.withColumn("salts", salts).drop("size"), "bucket"
    )


def _merge_largest_buckets(node_buckets: Column, buckets: DataFrame) -> Column:
    """Return a node's buckets, mapping each of the largest to the largest one with the same leader."""
    bucket_by_leader: dict[int, int] = {}
    largest = buckets.orderBy(desc("bucket_load"), "bucket").take(_MERGED_EARLY)
    bucket_map = {
        row.bucket: bucket_by_leader.setdefault(row.leader, row.bucket)
        for row in largest
    }
    replacements = map_from_arrays(
        nested_literal(list(bucket_map), "array<bigint>"),
        nested_literal(list(bucket_map.values()), "array<bigint>"),
    )

    def remap_bucket(bucket: Column) -> Column:
        return when(bucket.isin(list(bucket_map)), replacements[bucket]).otherwise(
            bucket
        )

    return array_distinct(transform(node_buckets, remap_bucket))


def _assign_prefix_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket nodes by each shingle that could be the rarest one shared by a matching pair.

    Like `_assign_lsh_buckets`, this returns one row per node and bucket. Given the rarest shared
    shingle, the overlap is limited to the shingles that are no rarer, which bounds the size of a match
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A node stays in a
    bucket only if the leader, the node with the fewest shingles, is within that bound (`reach`).
    """
    exploded_shingle = explode_outer(_prefix_filter_shingles([], similarity)).alias(
        "bucket"
    )
    by_shingle = add_salt(nodes.select("node", exploded_shingle), "node").groupBy(
        "bucket"
    )
    shingle_counts = by_shingle.agg(count("*").alias("nodes"), collect_salt_bitmask())
    shared_shingles = materialize(shingle_counts.filter("nodes > 1"))
    frequency_order = [desc("nodes"), "bucket"]
    common_shingles = [
        row.bucket
        for row in shared_shingles.orderBy(frequency_order).take(_MAX_COMMON_SHINGLES)
    ]

    with_remaining = nodes.withColumn(
        "rest", _prefix_filter_shingles(common_shingles, similarity)
    )
    with_skip_count = with_remaining.withColumn(
        "skipped", col("n_shingles") - F.size("rest")
    )
    remaining_shingle = explode_outer("rest").alias("bucket")
    node_shingles = add_salt(
        with_skip_count.select("node", "n_shingles", "skipped", remaining_shingle),
        "node",
    )
    rank_window = Window.partitionBy("node").orderBy(*frequency_order)
    max_overlap = col("skipped") + row_number().over(rank_window)
    size = col("n_shingles")
    max_match_size = col("reach")
    min_percent = similarity.min_percent
    prefixes = materialize(
        salted_join(node_shingles, shared_shingles, "bucket")
        .withColumn(
            "reach",
            floor(max_overlap.cast("long") * (100 + min_percent) / min_percent) - size,
        )
        .filter(100 * max_match_size >= min_percent * size)
        .select("bucket", "salt", "node", "n_shingles", "reach", _node_load(similarity))
    )
    buckets = prefixes.groupBy("bucket").agg(
        F.min(size).alias("smallest"),
        min_by("node", struct(size, "node")).alias("leader"),
        F.sum("load").alias("bucket_load"),
        collect_salt_bitmask(),
    )
    candidates = salted_join(prefixes, buckets, "bucket").filter(
        max_match_size >= col("smallest")
    )
    return candidates.withColumn("may_be_smaller", max_match_size >= size)


def _prefix_filter_shingles(
    common_shingles: list[int], similarity: SimilarityConfig
) -> Column:
    """Return a text's shingles, excluding `common_shingles` that cannot be its rarest shared one.

    A matching pair shares at least `min_percent` of either set, so just under that many can be skipped,
    most frequent first. This avoids shuffling template shingles for the join with the counts.
    """

    def filter_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(texts, similarity.shingle_words)
        ]
        flat_ranks = pc.index_in(
            pa.array(np.concatenate(shingle_sets)),
            pa.array(common_shingles, pa.int64()),
        )
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])[1:-1]
        filtered_sets = []
        for shingles, ranks in zip(
            shingle_sets,
            np.split(flat_ranks.fill_null(len(common_shingles)).to_numpy(), offsets),
        ):
            max_skipped = (similarity.min_percent * len(shingles) - 1) // 100
            n_skipped = min(np.count_nonzero(ranks < len(common_shingles)), max_skipped)
            filtered_sets.append(shingles[np.argsort(ranks)[n_skipped:]])
        return make_list_array(
            [len(shingles) for shingles in filtered_sets], np.concatenate(filtered_sets)
        )

    return apply_text_udf(filter_shingles, "array<bigint>", "text")


def _merge_buckets_by_leader(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same leader. Nodes that shared a bucket still share one."""
    grouped = members.groupBy("leader", "node", "salt", "load")
    return grouped.agg(
        F.max("bucket_load").alias("bucket_load"), col("leader").alias("bucket")
    )


def _node_load(similarity: SimilarityConfig) -> Column:
    min_load = similarity.tile_shingles // similarity.tile_rows
    return greatest("n_shingles", lit(min_load)).alias("load")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's node."""
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("other", "node")).drop("other")


def _assign_leader_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to tiles in which a leader is the probe for one shard of its bucket's members."""
    pairs = members.filter(col("node") != col("leader")).select(
        "leader",
        col("node").alias("follower"),
        _num_shards(col("bucket_load"), similarity).alias("shares"),
    )
    pair_nodes = pairs.withColumn("node", explode(array("leader", "follower")))
    return pair_nodes.select(
        xxhash64("leader", _shard_id("follower", "shares")).alias("tile"),
        "node",
        col("node").alias("component"),
        (col("node") == col("leader")).alias("probe"),
    ).distinct()


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the rows of buckets with several components, merging buckets that have identical nodes.

    Any missing edge has an endpoint outside the largest component, and an endpoint that
    `may_be_smaller` than the other. In each bucket, the kind with less total load is marked as `probe`.
    """
    labelled = _with_component(members, components)
    load = col("load")
    may_be_smaller = col("may_be_smaller")
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.sum(load).alias("load"),
        F.sum(load * may_be_smaller.cast("int")).alias("smaller_load"),
        bit_xor(xxhash64("node", may_be_smaller)).alias("content"),
        collect_salt_bitmask(),
    )
    outside_load = F.sum(load) - F.max(load)
    smaller_load = F.sum("smaller_load")
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("load", "component")).component.alias("largest"),
        (smaller_load < outside_load).alias("by_size"),
        least(smaller_load, outside_load).alias("probe_load"),
        F.sum(load).alias("whole_load"),
        bit_xor("content").alias("content"),
        bit_or("salts").alias("salts"),
    )
    is_probe = when(col("by_size"), may_be_smaller).otherwise(
        col("component") != col("largest")
    )
    rows = salted_join(labelled, bucket_stats.filter(col("probe_load") > 0), "bucket")
    bucket_columns = ["content", "probe_load", "whole_load"]
    return rows.select(*bucket_columns, "node", "component", is_probe.alias("probe"))


def _assign_probe_tiles(split: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to tiles that pair each shard of a bucket's probes with each shard of all its nodes."""

    def build_assignment(row: Column, column: Column, is_probe: bool) -> Column:
        tile = xxhash64("content", row, column)
        return struct(tile.alias("tile"), lit(is_probe).alias("probe"))

    def shard_range(count_col: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_col) - 1)

    probe_shard = _shard_id("node", "probe_shares")
    target_shard = _shard_id("node", "shares")
    target_tiles = transform(
        shard_range("probe_shares"),
        lambda row: build_assignment(row, target_shard, False),
    )
    probe_tiles = transform(
        shard_range("shares"),
        lambda column: build_assignment(probe_shard, column, True),
    )
    tile_assignments = when(col("probe"), concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return (
        split.repartition("node")
        .withColumn("probe_shares", _num_shards(col("probe_load"), similarity))
        .withColumn("shares", _num_shards(col("whole_load"), similarity))
        .select("node", "component", inline(tile_assignments))
        .groupBy("tile", "node", "component")
        .agg(F.max("probe").alias("probe"))
    )


def _num_shards(load: Column, similarity: SimilarityConfig) -> Column:
    return ceil(load / similarity.tile_shingles)


def _shard_id(node: str, num_shards_col: str) -> Column:
    return pmod(F.hash(node).cast("long"), col(num_shards_col))


def _link(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's probes with rows of other components and return the edges that merge components."""
    sizes = tile["n_shingles"].to_numpy()
    component_ids = tile["component"].to_numpy().copy()
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE)
    sketches = Sketches(registers.reshape(len(tile), NUM_BUCKETS), sizes)
    pending = np.ones(len(tile), bool)
    shingle_sets = None
    src_ids = []
    dst_ids = []

    def filter_by_jaccard(
        intersection: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[probe] + sizes[candidates] - intersection
        return candidates[100 * intersection >= similarity.min_percent * union]

    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        pending[probe] = False
        candidates = np.flatnonzero(pending & (component_ids != component_ids[probe]))
        if shingle_sets:
            candidates = filter_by_jaccard(
                np.minimum(
                    shingle_sets.shareable[probe], shingle_sets.shareable[candidates]
                ),
                candidates,
            )
        if len(candidates):
            candidates = candidates[
                sketches.jaccard(probe, candidates) >= similarity.least_estimate
            ]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or _TileShingleSets(
            tile["text"], similarity.shingle_words
        )
        for matched_id in set(
            component_ids[
                filter_by_jaccard(shingle_sets.overlaps(probe, candidates), candidates)
            ]
        ):
            src_ids.append(component_ids[probe])
            dst_ids.append(matched_id)
            component_ids[component_ids == matched_id] = component_ids[probe]
    return pa.table(
        {"node": pa.array(src_ids, pa.int64()), "other": pa.array(dst_ids, pa.int64())}
    )


class _TileShingleSets:
    """A tile's shingle sets. `shareable` counts each set's shingles that also occur in another set."""

    def __init__(self, texts: pa.ChunkedArray, width: int) -> None:
        shingle_sets = [
            shingles
            for batch in iter_text_slices(texts)
            for shingles in build_shingle_sets(batch, width)
        ]
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        codes = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(codes) > 1
        self.shareable = np.add.reduceat(is_shared[codes], offsets, dtype=np.int64)
        self._codes = np.split(codes, offsets[1:])
        self._marks = np.zeros_like(is_shared)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the probe's set with each candidate's set."""
        candidate_codes = [self._codes[candidate] for candidate in candidates]
        self._marks[self._codes[probe]] = True
        in_probe = self._marks[np.concatenate(candidate_codes)]
        self._marks[self._codes[probe]] = False
        return np.add.reduceat(
            in_probe,
            sizes_to_offsets(list(map(len, candidate_codes)))[:-1],
            dtype=np.int64,
        )
