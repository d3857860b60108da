"""Hard negative mining: find rows with a different label that score nearly as high as a positive.

An anchor's positives are its top-scoring rows with the same label. Each positive defines a score
window just below its own score, in which negatives are hard but unlikely to be false negatives.
Because the windows overlap, their upper bounds are used to split the score range into disjoint
slots. Each tile (a block of anchors paired with a shard of rows) emits only its top-k rows per
anchor and slot. A window's top-k is then taken from its own slot, followed by the lower slots.

Scores are exact integers, the search is exhaustive, and no vectors are broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.session import materialize, shuffle_partitions

# Scores saturate at this magnitude, which reserves the minimum int64 as a sentinel for masked rows.
_MAX_SCORE = 2**63 - 1
_MASKED_SCORE = -(2**63)

# Doubles represent integers exactly up to this value, so smaller products can use fast float matmul.
_MAX_EXACT_DOUBLE = 2.0**53

_SCORES_PER_BATCH = 2**20
_MIN_ROWS_PER_SHARD = 1024
_BYTES_PER_ROW = 64

_CANDIDATE_COLUMNS = ("anchor_id", "slot", "row_id", "score")

# Takes a batch of anchors, their scores and a same-label mask; yields a boolean row mask per slot.
SlotMaskFn = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each anchor gets up to `positives` positives. Each positive gets up to `negatives` negatives
    that score between `min_percent` and `max_percent` of its score. A vector component x is
    quantised to floor(`scale` * x). Each side of a tile takes about `tile_bytes`.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    tile_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must rise, between 0 and 100")
        if min(self.positives, self.negatives, self.scale, self.tile_bytes) < 1:
            raise ValueError("counts, scale and tile_bytes must be positive")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from `vec_id`, `embedding` and `label` columns.

    `is_anchor` may reference these three columns. Returns `anchor_id`, `positive_id`, `rank`,
    `negative_id`, `positive_score` and `negative_score`. Candidates are ranked by descending score,
    with ties broken by the smaller id. An anchor is never its own positive, and a positive with an
    empty score window produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest (label, vector). Shorter vectors are zero-padded, and
    scores that overflow 64 bits saturate. Empty input returns an empty result, and other columns
    are ignored.
    """
    rows = materialize(_clean_embeddings(embeddings))
    anchors = rows.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    search = _TiledSearch.of(rows, is_anchor, config)

    positives = search.best(anchors, _same_label_masks, config.positives)
    windows = materialize(_build_score_windows(positives, config))
    anchors_with_limits = anchors.join(_collect_slot_limits(windows), "anchor_id")
    negatives = search.best(anchors_with_limits, _negative_slot_masks, config.negatives)
    return _select_window_negatives(windows, negatives, config.negatives)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    valid = embeddings.select("vec_id", "label", "embedding").dropna().filter(is_finite)
    deduplicated = valid.groupBy("vec_id").agg(
        F.min(struct("label", "embedding")).alias("row")
    )
    return deduplicated.select(col("vec_id").cast("long"), "row.*")


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the `upper` bound and `positives` per anchor and `slot`, where slot 0 is highest."""
    bounds = {
        "upper": _floor_percent_of(col("score"), config.max_percent),
        "lower": -_floor_percent_of(-col("score"), config.min_percent),
    }
    by_upper_desc = Window.partitionBy("anchor_id").orderBy(desc("upper"))
    return (
        positives.withColumns(bounds)
        .filter(col("lower") <= col("upper"))
        .groupBy("anchor_id", "upper")
        .agg(collect_list(struct("row_id", "score", "lower")).alias("positives"))
        .withColumn("slot", row_number().over(by_upper_desc) - 1)
    )


def _floor_percent_of(score: Column, percent: int) -> Column:
    hundreds = call_function("div", score, lit(100))
    return hundreds * percent + floor(score % 100 * percent / 100)


def _collect_slot_limits(windows: DataFrame) -> DataFrame:
    """Return descending `limits` per anchor. Slot i covers scores in (limits[i + 1], limits[i]]."""
    upper_bounds = sort_array(collect_list("upper"), asc=False)
    min_limit = F.min(array_min("positives.lower")) - 1
    return windows.groupBy("anchor_id").agg(
        array_append(upper_bounds, min_limit).alias("limits")
    )


def _select_window_negatives(
    windows: DataFrame, negatives: DataFrame, top_k: int
) -> DataFrame:
    """Select the `top_k` negatives within each positive's score window.

    Slots are disjoint and in descending order, so concatenating their lists keeps them sorted.
    """
    sorted_negatives = sort_array(collect_list(struct("place", "row_id", "score")))
    per_slot = negatives.groupBy("anchor_id", "slot").agg(
        sorted_negatives.alias("best")
    )
    by_slot = Window.partitionBy("anchor_id").orderBy("slot")
    suffix = by_slot.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    in_window = F.filter(
        "merged", lambda negative: negative.score >= col("positive.lower")
    )
    return (
        windows.join(per_slot, ["anchor_id", "slot"], "left")
        .withColumn(
            "merged", F.slice(flatten(collect_list("best").over(suffix)), 1, top_k)
        )
        .withColumn("positive", explode("positives"))
        .select(
            "anchor_id", "positive", posexplode(in_window).alias("before", "negative")
        )
        .select(
            "anchor_id",
            col("positive.row_id").alias("positive_id"),
            (col("before") + 1).alias("rank"),
            col("negative.row_id").alias("negative_id"),
            col("positive.score").alias("positive_score"),
            col("negative.score").alias("negative_score"),
        )
    )


def _same_label_masks(
    anchors: pa.Table, scores: np.ndarray, alike: np.ndarray
) -> Iterator[np.ndarray]:
    yield alike


def _negative_slot_masks(
    anchors: pa.Table, scores: np.ndarray, alike: np.ndarray
) -> Iterator[np.ndarray]:
    limits = _pad_to_matrix(anchors["limits"], np.int64(_MAX_SCORE))
    for slot in range(limits.shape[1] - 1):
        yield ~alike & (scores <= limits[:, [slot]]) & (scores > limits[:, [slot + 1]])


@dataclass(frozen=True)
class _TiledSearch:
    """Exhaustive top-k search that pairs every block of anchors with every shard of rows.

    Both sides are hash-partitioned by id rather than by label.
    """

    rows: DataFrame
    blocks: int
    shards: int
    scale: int

    @classmethod
    def of(
        cls, rows: DataFrame, is_anchor: Column, config: MiningConfig
    ) -> _TiledSearch:
        tile_share = (
            size("embedding").cast("long") * 8 + _BYTES_PER_ROW
        ) / config.tile_bytes
        stats = rows.agg(
            count("*"), F.sum(tile_share), F.sum(when(is_anchor, tile_share))
        )
        n_rows, n_shards, n_blocks = (math.ceil(value or 1) for value in stats.first())
        min_shards = min(
            shuffle_partitions(rows.sparkSession) // n_blocks,
            n_rows // _MIN_ROWS_PER_SHARD,
        )
        return cls(rows, n_blocks, max(n_shards, min_shards), config.scale)

    def best(
        self, anchors: DataFrame, slot_mask_fn: SlotMaskFn, top_k: int
    ) -> DataFrame:
        """Return the `top_k` rows per anchor and slot, with their rank in `place`."""
        scale = self.scale

        def find_candidates(block: pa.Table, shard: pa.Table) -> pa.Table:
            empty = np.empty((len(_CANDIDATE_COLUMNS), 0), np.int64)
            columns = np.hstack(
                [empty, *_search_tile(block, shard, slot_mask_fn, top_k, scale)]
            )
            return pa.table(list(columns), _CANDIDATE_COLUMNS)

        blocks = self._seated(
            anchors,
            _hash_partition_id("anchor_id", self.blocks),
            _explode_partition_ids(self.shards),
        )
        shards = self._seated(
            self.rows,
            _explode_partition_ids(self.blocks),
            _hash_partition_id("vec_id", self.shards),
        )
        tiles = blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        candidates = tiles.applyInArrow(
            find_candidates, ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
        )
        by_score = Window.partitionBy("anchor_id", "slot").orderBy(
            desc("score"), "row_id"
        )
        return candidates.withColumn("place", row_number().over(by_score)).filter(
            col("place") <= top_k
        )

    def _seated(self, df: DataFrame, block: Column, shard: Column) -> DataFrame:
        """Add the `block` and `shard` keys and repartition by them.

        The partition count is explicit so that Spark does not coalesce partitions: tiles are far
        more expensive to process than their size in bytes suggests.
        """
        n_partitions = min(
            self.blocks * self.shards, shuffle_partitions(df.sparkSession)
        )
        aliased_columns = [col(name).alias(name) for name in df.columns]
        keyed = df.select(*aliased_columns, block.alias("block"), shard.alias("shard"))
        return keyed.repartition(n_partitions, "block", "shard")


def _hash_partition_id(column: str, n_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, slot_mask_fn: SlotMaskFn, top_k: int, scale: int
) -> Iterator[np.ndarray]:
    """Yield one tile's top-k per anchor and slot. Rows are sorted so ties go to the smaller id."""
    if not len(block) or not len(shard):
        return
    shard = shard.sort_by("vec_id")
    row_ids = shard["vec_id"].to_numpy()
    unique_labels = shard["label"].unique()
    label_codes = pc.index_in(shard["label"], unique_labels).to_numpy()
    vectors = _quantise(shard["embedding"], scale)
    max_abs = np.abs(vectors).max(initial=0)
    batch_size = max(1, _SCORES_PER_BATCH // len(shard))
    for anchors in (
        block[start : start + batch_size] for start in range(0, len(block), batch_size)
    ):
        anchor_ids = anchors["anchor_id"].to_numpy()
        anchor_idx = np.arange(len(anchors))
        scores = _inner_products(
            _quantise(anchors["embedding"], scale), vectors, max_abs
        )
        scores[anchor_ids[:, None] == row_ids] = _MASKED_SCORE
        same_label = (
            pc.index_in(anchors["label"], unique_labels)
            .fill_null(-1)
            .to_numpy()[:, None]
            == label_codes
        )
        for slot, slot_mask in enumerate(slot_mask_fn(anchors, scores, same_label)):
            remaining = np.where(slot_mask, scores, _MASKED_SCORE)
            for _ in range(top_k):
                best_idx = remaining.argmax(axis=1)
                top_scores, remaining[anchor_idx, best_idx] = (
                    remaining[anchor_idx, best_idx],
                    _MASKED_SCORE,
                )
                candidates = np.stack(
                    [
                        anchor_ids,
                        np.full_like(top_scores, slot),
                        row_ids[best_idx],
                        top_scores,
                    ]
                )
                yield candidates[:, top_scores != _MASKED_SCORE]


def _quantise(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    max_abs = np.finfo(np.float64).max / scale / 2
    return np.floor(
        _pad_to_matrix(vectors, np.float64(0)).clip(-max_abs, max_abs) * scale
    )


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: np.generic) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max()), fill_value)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _inner_products(
    anchors: np.ndarray, rows: np.ndarray, row_max_abs: float
) -> np.ndarray:
    n_dims = min(anchors.shape[1], rows.shape[1])
    anchors = anchors[:, :n_dims]
    rows = rows[:, :n_dims]
    if np.abs(anchors).sum(axis=1).max() < _MAX_EXACT_DOUBLE / 2 / max(row_max_abs, 1):
        return (anchors @ rows.T).astype(np.int64)
    to_bigint = np.frompyfunc(int, 1, 1)
    return (
        (to_bigint(anchors) @ to_bigint(rows).T)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )
