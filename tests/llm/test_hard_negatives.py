import math
import random

import pytest
from pyspark.sql.functions import col

from holdfast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from holdfast.llm.queries import hard_negatives
from holdfast.llm.queries_sql import HARD_NEGATIVES_SQL
from holdfast.llm.tables import SCHEMAS
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def run_mining(spark, rows, config):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["embeddings"])
    )
    return mine_hard_negatives(embeddings_df, col("vec_id") % 5 == 0, config)


def brute_force_triplets(rows, config):
    points = {
        n: ([math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    }
    triplets = []
    for anchor in (n for n in points if n % 5 == 0):
        anchor_vector, label = points[anchor]
        scores = {
            n: sum(x * y for x, y in zip(anchor_vector, point))
            for n, (point, _) in points.items()
        }
        ranked = sorted(points.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if points[n][1] == label][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            candidates = [
                n
                for n in ranked
                if points[n][1] != label and low <= 100 * scores[n] <= high
            ]
            triplets += [
                (anchor, positive, rank, n, scores[positive], scores[n])
                for rank, n in enumerate(candidates[: config.negatives], 1)
            ]
    return triplets


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(tile_bytes=1500),
        MiningConfig(40, 7, 0, 100, tile_bytes=4000),
    ],
)
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, mining):
    rng = random.Random(8)
    rows = [
        (
            n,
            [rng.randint(-3, 5) / 256 for _ in range(rng.choice([3, 3, 2, 0]))],
            rng.randrange(9),
        )
        for n in range(-20, 160)
    ]
    rows += [(n, [0.01, 0.01, 0.0], n % 2) for n in range(160, 250)] + [
        (250, [1.0], 77)
    ]
    expected = brute_force_triplets(rows, mining)
    assert len(expected) > 400
    assert_rows_equal(run_mining(spark, rng.sample(rows, len(rows)), mining), expected)


def test_scores_beyond_double_precision_are_exact(spark):
    rng = random.Random(2)
    rows = [(n, [rng.uniform(2e6, 6e6) for _ in range(3)], n % 3) for n in range(40)]
    expected = brute_force_triplets(rows, MiningConfig())
    assert min(row[5] for row in expected) > 2**53
    assert_rows_equal(run_mining(spark, rows, MiningConfig()), expected)


def test_score_saturates_on_int64_overflow(spark):
    rows = [(0, [1.0], 1), (1, [1e308], 1), (2, [1e14], 2)]
    assert_rows_equal(
        run_mining(spark, rows, MiningConfig()),
        [(0, 1, 1, 2, 2**63 - 1, 65536 * 10**14)],
    )


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [0.75, 0.0], 2),
        (3, [0.5, 0.0], 2),
    ]
    invalid_rows = [
        (n, [0.9, x], 2)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf], 10)
    ]
    invalid_rows += [
        (20, None, 2),
        (25, [0.9, 0.0], None),
        (None, [0.9, 0.0], 2),
        (2, [0.9, 0.0], 3),
    ]
    expected = [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 32768)]
    assert_rows_equal(
        run_mining(spark, valid_rows * 2 + invalid_rows, MiningConfig()), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [-1.0], 1)]])
def test_returns_empty_without_rows_anchors_or_score_windows(spark, rows):
    assert run_mining(spark, rows, MiningConfig()).isEmpty()


def test_sample_embeddings_match_reference_sql(spark, sample_tables):
    result_df = hard_negatives(spark, sample_tables)
    assert_matches_sql(result_df, HARD_NEGATIVES_SQL, sample_tables)
    assert not result_df.isEmpty()
