"""Builders for small test datasets. All members, pages and diagnoses are synthetic."""

from __future__ import annotations

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.settings import (
    GradientBoosting,
    RandomForest,
    Logistic,
    MultilayerPerceptron,
)
from holdfast.sources.feeds import FEEDS
from holdfast.sources.tables import SCHEMAS

# The four model families, configured small enough to train in seconds.
SMALL_LEARNERS = (
    Logistic(),
    RandomForest(trees=10, depth=4),
    GradientBoosting(trees=4, depth=3),
    MultilayerPerceptron(hidden_layers=(8, 4), max_passes=20),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from a DDL schema or table name. Dates and timestamps may be strings."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows]).cast(_ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_zip(
    files: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(output_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def make_tables_with_churn_signal(num_members: int = 400) -> dict[str, list[tuple]]:
    """Generate a label table and event logs in which low app usage correlates with churn."""
    rng = random.Random(11)
    tables = {
        "members": [(None, 1, None, 0), (-1, 9, None, 0)],
        "web_visits": [],
        "app_usage": [],
    }
    tables["claims"] = [(1, "I10", None, date(2025, 7, 1))]
    for member_id in range(num_members):
        churn = int(rng.random() < 0.3)
        signup_date = date(2024, 1, 1) + timedelta(rng.randrange(500))
        tables["members"].append((member_id, churn, signup_date, rng.randrange(2)))
        for _ in range(rng.randrange(4 if churn else 10)):
            ts = datetime(2025, 5, 1) + timedelta(hours=rng.randrange(1700))
            tables["app_usage"].append((member_id, "session", ts, ts.date()))
        ts = datetime(2025, 6, 1)
        tables["web_visits"].append(
            (member_id, "/", rng.choice(["Diet", "Tax"]), None, ts, ts.date())
        )
    return tables


def to_delivered_files(
    tables: Mapping[str, Iterable[Sequence]],
) -> dict[str, str | bytes]:
    """Serialize the label table and event logs as the four raw feed files."""
    files = {}
    for feed in FEEDS:
        buffer = io.StringIO()
        records = (row[: len(feed.columns)] for row in tables[feed.table])
        csv.writer(buffer).writerows([feed.headings.values(), *records])
        name, content = feed.file_name, buffer.getvalue()
        files[name] = make_zip({"a.csv": content}) if name.endswith(".zip") else content
    return files


def make_edge_case_tables(
    seed: int = 7, num_members: int = 300
) -> dict[str, list[tuple]]:
    """Generate every stored table with nulls, duplicates, ties, boundary values and a hot key."""
    rng = random.Random(seed)
    ids = [2**33 + i for i in range(num_members)]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def choice_or_null(*values: object) -> object:
        return maybe_null(rng.choice(values))

    def random_member_id() -> object:
        return maybe_null(
            ids[0]
            if rng.random() < 0.35
            else rng.choice([*ids[: num_members - 20], -1, 7])
        )

    def random_timestamp() -> datetime:
        return datetime(2025, 1, 1) + timedelta(hours=12 * rng.randrange(390))

    def random_load_date(event_date: date) -> date:
        return min(
            event_date + timedelta(rng.choice([0, 1, 1, 1, 40])), date(2025, 7, 16)
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows += rng.choices(rows, k=len(rows) // 25)
        return rng.sample(rows, len(rows))

    def make_member_row(member_id: object) -> tuple:
        signup_date = date(2024, 11, 1) + timedelta(
            rng.choice([0, 0, rng.randrange(300)])
        )
        return (
            member_id,
            choice_or_null(*[0] * 12, *[1] * 6, 2),
            maybe_null(signup_date),
            choice_or_null(0, 0, 1, 1, 9),
        )

    def random_text() -> object:
        padding = "padding " * rng.choice([0, 0, 0, 60])
        words = (
            "DIET",
            "Interest",
            "sle ep",
            "CAFÉ",
            "cafe",
            "streß",
            "Cardio\nstress",
            "",
            "a.b",
        )
        return maybe_null(padding + rng.choice(words))

    def random_score(model: str) -> object:
        if rng.random() < 0.05:
            return choice_or_null(float("nan"), -0.1, 1.5)
        if model == "coarse":
            return rng.choice([0.0, 0.1, 0.29, 0.29, 0.29, 0.5, 0.57, 0.89, 1.0])
        return 0.3 + rng.randrange(500) * 1e-15 if model == "crowded" else rng.random()

    member_rows = add_duplicates(
        [make_member_row(maybe_null(member_id)) for member_id in ids]
    )
    member_rows += [(1, 0, None, 0), (2, 0, None, 1), (3, 1, date(2026, 1, 1), None)]
    models = ("coarse", "crowded", "Fine")
    scores = [
        (member_id, model, random_score(model))
        for member_id in [*ids, 7]
        for model in models
    ]
    scores += [(1, "early stayers/ü", 0.4), (2, "early stayers/ü", 0.05), (3, "", 0.05)]
    codes = ("E11.9", "e11.9", "E11", "I10", "I10 ", "Z71.3", "", "K21")
    updates = [
        (
            n,
            *make_member_row(random_member_id()),
            choice_or_null(random_timestamp(), datetime(2025, 8, 1)),
        )
        for n in range(200)
    ]
    return {
        "members": member_rows,
        "web_visits": add_duplicates(
            [
                (
                    random_member_id(),
                    choice_or_null("/a", "/b", ""),
                    random_text(),
                    random_text(),
                    maybe_null(ts),
                    random_load_date(ts.date()),
                )
                for ts in (random_timestamp() for _ in range(8 * num_members))
            ]
        ),
        "app_usage": add_duplicates(
            [
                (
                    random_member_id(),
                    choice_or_null("session", ""),
                    maybe_null(ts),
                    random_load_date(ts.date()),
                )
                for ts in (random_timestamp() for _ in range(6 * num_members))
            ]
        ),
        "claims": add_duplicates(
            [
                (
                    random_member_id(),
                    choice_or_null(*codes),
                    maybe_null(claim_date),
                    random_load_date(claim_date),
                )
                for claim_date in (
                    random_timestamp().date() for _ in range(3 * num_members)
                )
            ]
        ),
        "member_updates": add_duplicates(updates),
        "model_scores": add_duplicates(scores),
        "topic_keywords": [
            ("food", "diet"),
            ("food", "Diet"),
            ("food", "café"),
            ("dots", "."),
            ("dots", None),
            ("lines", "o\ns"),
            ("Food", "REST"),
            ("blank", ""),
            (None, "diet"),
        ],
        "condition_codes": [
            ("heart", "I10"),
            ("heart", "I10"),
            ("both", "I10"),
            ("both", "E11.9"),
            ("blank", ""),
            ("unseen", "X00"),
            ("heart", None),
            (None, "K21"),
        ],
        "outreach_plans": [
            (1, 10, 1000, 30),
            (2, 100, 1000, 30),
            (3, 0, 0, 0),
            (4, 1, 333, 1),
            (5, -5, -100, 20),
            (6, 2**31 - 1, 2**31 - 1, 2**31 - 1),
            (7, None, 1000, 30),
        ],
    }
