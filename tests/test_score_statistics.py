"""Compare calibration, paired AUC tests and signal screening with naive reference implementations."""

from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from holdfast.queries import activity, evaluation
from holdfast.queries.members_sql import TEMPORAL_SPLIT_SQL
from tests.building import make_edge_case_tables, write_tables
from tests.comparing import assert_rows_equal, connect

MEMBERS_SQL = f"""
    (SELECT member_id, min(churn) AS churn FROM members GROUP BY ALL HAVING count(*) = 1)
    LEFT JOIN ({TEMPORAL_SPLIT_SQL}) USING (member_id)
"""


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, sample_tables, tmp_path_factory):
    if request.param == "sample":
        return sample_tables
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="module")
def scores(tables):
    sql = f"SELECT DISTINCT * FROM {MEMBERS_SQL} JOIN model_scores USING (member_id)"
    scores_pdf = connect(tables).sql(f"{sql} WHERE score BETWEEN 0 AND 1").df()
    return dict(list(scores_pdf.groupby("model_name")))


def pool_adjacent_violators(train_pdf):
    counts_by_score = train_pdf.groupby("score").churn.agg(["sum", "count"])
    pools = []
    for churner_count, member_count in counts_by_score.itertuples(index=False):
        pools.append(np.array([churner_count, member_count, 1], int))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    return counts_by_score.index, [
        pool[0] / pool[1] for pool in pools for _ in range(pool[2])
    ]


def test_calibration_matches_isotonic_regression(spark, tables, scores):
    expected = []
    for model_name, pdf in scores.items():
        knots, fitted = pool_adjacent_violators(pdf[pdf.split == "train"])
        calibrated = (
            np.interp(pdf.score, knots, fitted).tolist()
            if fitted
            else [None] * len(pdf)
        )
        expected += [
            (model_name, *pair) for pair in zip(pdf.member_id.tolist(), calibrated)
        ]
    assert_rows_equal(
        evaluation.calibrated_scores(spark, tables).drop("split", "score"), expected
    )


def test_significance_matches_delong(spark, tables, scores):
    expected = []
    for model_a, model_b in combinations(sorted(scores), 2):
        paired = scores[model_a].merge(
            scores[model_b], on=["member_id", "churn", "split"]
        )
        paired = paired[paired.split == "test"]
        churners, non_churners = paired[paired.churn == 1], paired[paired.churn == 0]
        if min(len(churners), len(non_churners)):
            wins_a, wins_b = (
                (
                    np.sign(
                        np.subtract.outer(
                            churners[col].values, non_churners[col].values
                        )
                    )
                    + 1
                )
                / 2
                for col in ("score_x", "score_y")
            )
            placement_diffs = [(wins_a - wins_b).mean(axis) for axis in (0, 1)]
            std_error = np.sqrt(
                sum(diff.var(ddof=1) / len(diff) for diff in placement_diffs)
            )
            is_significant = abs(wins_a.mean() - wins_b.mean()) > 1.96 * std_error
            expected.append(
                (
                    model_a,
                    model_b,
                    len(paired),
                    wins_a.mean(),
                    wins_b.mean(),
                    std_error,
                    is_significant,
                )
            )
        elif len(paired):
            expected.append((model_a, model_b, len(paired), None, None, None, None))
    assert_rows_equal(evaluation.model_significance(spark, tables), expected)


def test_signal_screen_matches_reference(spark, tables):
    def fetch_rows(sql):
        return connect(tables).sql(sql).fetchall()

    churn_by_member = dict(
        fetch_rows(f"SELECT member_id, churn FROM {MEMBERS_SQL} WHERE split = 'train'")
    )
    members_by_signal = defaultdict(set)
    for member_id, code in fetch_rows(
        "SELECT member_id, icd_code FROM claims WHERE icd_code IS NOT NULL"
    ):
        members_by_signal["icd_code", code].add(member_id)
    visits_sql = (
        "SELECT member_id, title, description FROM web_visits WHERE url IS NOT NULL"
    )
    for member_id, *texts in fetch_rows(visits_sql):
        for text in filter(None, texts):
            for is_word, letters in groupby(text, str.isalpha):
                if is_word:
                    members_by_signal["word", "".join(letters).lower()].add(member_id)

    labels = np.array(list(churn_by_member.values()))
    expected = []
    for signal, member_ids in members_by_signal.items():
        has_signal = np.isin(list(churn_by_member), list(member_ids - {None}))
        if has_signal.any():
            stats = (
                labels[has_signal].mean(),
                labels[~has_signal].mean(),
                np.corrcoef(has_signal, labels)[0, 1],
            )
            expected.append(
                (*signal, int(has_signal.sum()), int(labels[has_signal].sum()), *stats)
            )
    assert_rows_equal(activity.churn_signal_screen(spark, tables), expected)
