import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import concat, lit

from holdfast.operators.content import PAGE_TEXTS, tag_visits, topic_visits
from holdfast.operators.features import app_features, build_feature_table, web_features
from holdfast.operators.members import temporal_features
from holdfast.session import session_options
from holdfast.settings import FeatureSettings
from holdfast.sources.tables import read_table
from tests.building import make_edge_case_tables, make_df
from tests.comparing import assert_rows_equal

SETTINGS = FeatureSettings(as_of=date(2025, 7, 16))

VISIT_SCHEMA = (
    "member_id bigint, url string, title string, description string, ts timestamp_ntz"
)
EVENT_SCHEMA = "member_id bigint, event_type string, ts timestamp_ntz"
CLAIM_SCHEMA = "member_id bigint, icd_code string, diagnosis_date date"

# These members, visits and diagnoses are synthetic test data.
MEMBERS = [
    (1, 0, "2025-01-20", 1),
    (2, 1, "2024-12-31", 0),
    (3, 0, "2025-03-28", 0),
    (4, 1, "2025-03-02", 1),
    (5, 0, None, 0),
]
VISITS = [
    (1, "/a", "Mediterranean DIET", "Fiber and cardio tips", "2025-07-01 23:00:00"),
    (1, "/b", "Interest rates", None, "2025-07-02 01:00:00"),
    (2, "/c", None, "Managing stress", "2025-07-01 08:00:00"),
    (2, None, "Sleep apnea", "Night routine", "2025-07-04 08:00:00"),
    (3, "/d", "Football scores", "League table", None),
    (99, "/e", "Fitness", "Unknown member", "2025-07-05 10:00:00"),
    (None, "/f", "Diet", "No member", "2025-07-05 11:00:00"),
]
EVENTS = [
    (1, "session", "2025-06-15 12:00:00"),
    (1, "session", "2025-06-15 12:00:01"),
    (2, "session", "2025-05-01 00:00:00"),
    (2, None, "2025-06-19 00:00:00"),
    (99, "session", "2025-07-15 12:00:00"),
]
CLAIMS = [
    (1, "E11.9", "2025-01-05"),
    (1, "E11.9", "2025-02-05"),
    (1, "I10", "2025-03-05"),
    (2, "e11.9", "2025-01-10"),
    (2, "Z71.3", "2025-01-11"),
    (3, None, "2025-04-01"),
]
EXPECTED_FEATURES = [
    (1, 177, 1, 2025, 2, 1, 2.0, 1, 1, 1, 0, 2, 1, 2.0, 1, 3, 1, 1, 0, 2, 0, 1),
    (2, 197, 12, 2024, 1, 4, 0.25, 0, 0, 0, 1, 1, 50, 0.02, 0, 2, 0, 0, 1, 2, 1, 0),
    (3, 110, 3, 2025, 1, 0, 0.0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 0),
    (4, 136, 3, 2025, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 1, 1),
    (5, 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture
def members(spark):
    return make_df(spark, MEMBERS, "members")


@pytest.fixture
def logs(spark):
    return {
        "web_visits": make_df(spark, VISITS, VISIT_SCHEMA),
        "app_usage": make_df(spark, EVENTS, EVENT_SCHEMA),
        "claims": make_df(spark, CLAIMS, CLAIM_SCHEMA),
    }


def test_feature_table_matches_hand_computed_values(members, logs):
    assert_rows_equal(build_feature_table(members, logs, SETTINGS), EXPECTED_FEATURES)


def test_supports_string_member_ids(members, logs):
    def with_string_ids(df):
        return df.withColumn("member_id", concat(lit("M"), "member_id"))

    string_id_logs = {name: with_string_ids(log) for name, log in logs.items()}
    features_df = build_feature_table(
        with_string_ids(members), string_id_logs, SETTINGS
    )
    assert_rows_equal(
        features_df, [(f"M{row[0]}", *row[1:]) for row in EXPECTED_FEATURES]
    )


@pytest.mark.parametrize(
    ("name", "places"),
    [
        ("web_visits", range(4, 11)),
        ("app_usage", range(11, 15)),
        ("claims", range(15, 20)),
    ],
)
def test_empty_log_yields_zeros_and_missing_log_omits_columns(
    members, logs, name, places
):
    features_df = build_feature_table(
        members, {**logs, name: logs[name].limit(0)}, SETTINGS
    )
    expected_rows = [
        [0 if n in places else v for n, v in enumerate(row)]
        for row in EXPECTED_FEATURES
    ]
    assert_rows_equal(features_df, expected_rows)

    del logs[name]
    expected_columns = [
        column for n, column in enumerate(features_df.columns) if n not in places
    ]
    assert build_feature_table(members, logs, SETTINGS).columns == expected_columns


def test_categories_conditions_and_recency_window_are_configurable(members, logs):
    custom_settings = replace(
        SETTINGS,
        categories={"sport": ["FOOTBALL"]},
        conditions={"typo": "e11.9"},
        recent_days=90,
    )
    features_df = build_feature_table(members, logs, custom_settings).filter(
        "member_id <= 3"
    )
    actual_df = features_df.select(
        "member_id", "sport_visits", "has_typo", "recent_sessions"
    )
    assert_rows_equal(actual_df, [(1, 0, 0, 2), (2, 0, 1, 1), (3, 1, 0, 0)])


def test_supports_regex_keywords(logs):
    patterns = {"whole": [r"\brest\b"], "opening": ["^(fiber|managing)"]}
    settings = replace(SETTINGS, categories=patterns, regex_keywords=True)
    features_df = web_features(logs["web_visits"], settings).filter("member_id <= 2")
    assert_rows_equal(
        features_df.select("whole_visits", "opening_visits"), [(0, 1), (0, 1)]
    )


def test_app_features_are_unaffected_by_session_time_zone_dst(spark):
    """In New York, 02:30 on 9 March 2025 does not exist."""
    events = [
        (1, "session", "2025-03-09 02:30:00"),
        (1, "session", "2025-03-10 02:30:00"),
        (2, "session", "2025-03-09 02:30:01"),
    ]
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        features_df = app_features(
            make_df(spark, events, EVENT_SCHEMA), replace(SETTINGS, recent_days=1)
        )
        assert_rows_equal(features_df, [(1, 2, 2, 1.0, 1), (2, 1, 1, 1.0, 1)])


def test_signup_time_after_midnight_shortens_tenure(spark):
    signups = [
        (1, "2025-07-14 00:00:00"),
        (2, "2025-07-14 00:00:01"),
        (3, "2025-07-16 09:00:00"),
    ]
    members = make_df(spark, signups, "member_id bigint, signup_date timestamp_ntz")
    tenure = temporal_features(members, SETTINGS.as_of).select(
        "member_id", "tenure_days"
    )
    assert_rows_equal(tenure, [(1, 2), (2, 1), (3, -1)])


def test_keyword_matching_is_case_insensitive_accent_sensitive_and_per_column(spark):
    pages = [(1, "CAFÉ", None), (2, "cafe", None), (3, "caf", "é"), (4, None, "ΚΟΣΜΟΣ")]
    visits = make_df(spark, pages, "member_id bigint, title string, description string")
    tagged = tag_visits(visits, {"coffee": ["café"], "world": ["ΚΟΣ"]})
    assert_rows_equal(
        tagged.select("member_id", "category"), [(1, "coffee"), (4, "world")]
    )


def test_chunked_keyword_table_matches_unchunked_result(spark, monkeypatch):
    tables = make_edge_case_tables()
    visits, keywords = (
        make_df(spark, tables[n], n) for n in ("web_visits", "topic_keywords")
    )
    unchunked_rows = topic_visits(visits, keywords).collect()
    assert len({row.topic for row in unchunked_rows}) == 4
    monkeypatch.setattr("holdfast.operators.content.MAX_PLAIN_SEARCHES", 0)
    assert_rows_equal(topic_visits(visits, keywords, chunk_bytes=80), unchunked_rows)
    assert topic_visits(visits, keywords.limit(0)).isEmpty()


@pytest.mark.parametrize("count", [300, 301, 5000])
def test_many_mixed_length_keywords_match_naive_substring_search(
    spark, sample_tables, count
):
    visits = read_table(spark, sample_tables, "web_visits")
    rows = (
        visits.dropna(subset=["member_id", "url"])
        .select("member_id", *PAGE_TEXTS)
        .collect()
    )
    texts = sorted({text for row in rows for text in row[1:] if text})
    rng, keywords = random.Random(count), []
    for text in rng.choices(texts, k=count):
        start = rng.randrange(len(text))
        keywords.append(
            (f"topic {rng.randrange(40)}", text[start : start + rng.randint(4, 28)])
        )

    def normalize_case(text):
        return text.lower().replace("ς", "σ")

    normalized_keywords = [
        (topic, normalize_case(keyword)) for topic, keyword in keywords
    ]
    topics_by_text = defaultdict(set)
    for text, normalized_text in zip(texts, map(normalize_case, texts)):
        topics_by_text[text] = {
            topic
            for topic, keyword in normalized_keywords
            if keyword in normalized_text
        }
    expected = Counter(
        (row[0], t)
        for row in rows
        for t in topics_by_text[row[1]] | topics_by_text[row[2]]
    )
    actual_df = topic_visits(
        visits.repartition(8), make_df(spark, keywords, "topic_keywords")
    )
    assert_rows_equal(
        actual_df, [(*key, visit_count) for key, visit_count in expected.items()]
    )


def test_keyword_index_matches_nested_long_and_special_character_keywords(spark):
    rng = random.Random(2)
    alphabet = "aab😀.(]\\-^ \nÉς"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(70))) for _ in range(120)
    ] + ["a" * 40]
    sizes = [1, 2, 3, 4, 7, 8, 9, 50]
    words = [text[rng.randrange(3) :][: rng.choice(sizes)] for text in texts]
    words += [word + "a" for word in words] + [
        "a" * size for size in range(1, 3000, 13)
    ]
    keywords = {f"topic_{n}": [w for w in words[n::60] if w] for n in range(60)} | {
        "none": []
    }
    pages = [(n, text, rng.choice([None, *texts])) for n, text in enumerate(texts)]
    visits = make_df(spark, pages, "member_id bigint, title string, description string")
    expected = [
        (member_id, topic, 2)
        for member_id, *page_texts in pages
        for topic, topic_words in keywords.items()
        if any(word in text for word in topic_words for text in page_texts if text)
    ]
    keyword_rows = [
        (topic, word) for topic, topic_words in keywords.items() for word in topic_words
    ]
    duplicated_visits = visits.union(visits).withColumn("url", lit("/"))
    assert_rows_equal(
        topic_visits(duplicated_visits, make_df(spark, keyword_rows, "topic_keywords")),
        expected,
    )
