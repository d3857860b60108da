"""Random sampling for tree training. It matches MLlib, so a seed gives the same trees at any scale."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DRAWS_PER_CHUNK = 100_000


def sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to compute bin thresholds."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def draw_bootstrap_counts(df: DataFrame, n_trees: int, seed: int) -> RDD:
    """Return bootstrap counts per row and tree, as chunks of (start index, counts).

    Chunks stay in the same partition as their rows. Within a partition, row r and tree t have
    index r * n_trees + t.
    """
    spark = df.sparkSession
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    offsets_df = df.select(
        (monotonically_increasing_id() % 2**33 * n_trees).alias("first")
    )
    indices_df = offsets_df.selectExpr(
        "true", f"explode(sequence(first, first + {n_trees - 1}))"
    )
    pairs = getattr(indices_df._jdf, "as")(
        encoders.tuple(encoders.BOOLEAN(), encoders.LONG())
    )
    pair_rdd = spark._jvm.JavaPairRDD.fromJavaRDD(pairs.javaRDD())
    sampled_rdd = pair_rdd.sampleByKey(True, {True: 1.0}, seed + 1).values()
    return RDD(
        spark._jvm.SerDeUtil.javaToPython(sampled_rdd), spark.sparkContext
    ).mapPartitions(_count_draws_by_chunk)


def _count_draws_by_chunk(places: Iterator[int]) -> Iterator[tuple[int, np.ndarray]]:
    while len(chunk := np.fromiter(islice(places, _DRAWS_PER_CHUNK), int)):
        yield chunk[0], np.bincount(chunk - chunk[0]).astype(np.uint8)


def get_node_sampling_order(spark: SparkSession, tree_ids: np.ndarray) -> np.ndarray:
    """Return the order in which nodes sample features, given their tree ids in creation order."""
    scala_map = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(np.unique(tree_ids).tolist(), 0)
    )
    rank_by_tree = {
        int(tree_id): rank
        for rank, tree_id in enumerate(scala_map.keysIterator().mkString(" ").split())
    }
    return np.argsort(
        [rank_by_tree[tree_id] for tree_id in tree_ids.tolist()], kind="stable"
    )[::-1]


def generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield one seed per node: the `java.util.Random.nextLong` sequence, as unsigned integers."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        high = (state * multiplier + 11) % 2**48
        state = (high * multiplier + 11) % 2**48
        yield (((high >> 16) - (state >> 47)) * 2**32 + (state >> 16)) % 2**64


def sample_feature_subsets(
    seeds: np.ndarray, width: int, subset_size: int
) -> np.ndarray:
    """For each node seed, reservoir-sample `subset_size` of `width` features to split on."""
    words = seeds.astype(">u8").view("<u4").reshape(-1, 2).T
    low = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low).astype(np.uint64) << 32 | low
    reservoir = np.tile(np.arange(subset_size), (len(seeds), 1))
    for feature_index in range(subset_size, width):
        high = _xorshift(state)
        state = _xorshift(high)
        slots = (
            (high % 2**26 * 2**27 + state % 2**27) / 2**53 * (feature_index + 1)
        ).astype(int)
        reservoir[slots < subset_size, slots[slots < subset_size]] = feature_index
    return reservoir


def _xorshift(state: np.ndarray) -> np.ndarray:
    state = state ^ (state << 21)
    state ^= state >> 35
    return state ^ (state << 4)


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        state = state ^ ((word << 15 | word >> 17) * 0x1B873593)
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 4 * len(words)
    state = (state ^ (state >> 16)) * 0x85EBCA6B
    state = (state ^ (state >> 13)) * 0xC2B2AE35
    return state ^ (state >> 16)
