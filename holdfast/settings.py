"""User-configurable settings, with defaults for a standard retention analysis."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from datetime import date
from importlib.resources.abc import Traversable
from typing import Any, ClassVar

# Health content categories and the keywords used to classify pages into them.
CATEGORIES = {
    "nutrition": ("nutrition", "diet", "mediterranean", "fiber", "eating"),
    "exercise": ("exercise", "movement", "fitness", "cardio", "strength"),
    "sleep": ("sleep", "rest", "apnea"),
    "mental_health": ("stress", "mindfulness", "meditation", "wellness"),
}

# Priority conditions and their ICD-10 codes.
CONDITIONS = {"diabetes": "E11.9", "hypertension": "I10", "dietary_counseling": "Z71.3"}

# Strings treated as null in input files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

METRICS = ("precision", "recall", "f1", "balanced_accuracy")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class FileSettings:
    """Settings for reading input files and stored tables.

    `date_pattern` and `time_pattern` are Spark datetime patterns for files that do not use
    `yyyy-MM-dd` and `yyyy-MM-dd HH:mm:ss`. Large files are read in parallel in splits of
    `piece_bytes`. If `id_type` is "string", member IDs can be any text and are compared exactly.
    """

    missing_tokens: Sequence[str] = MISSING_TOKENS
    date_pattern: str | None = None
    time_pattern: str | None = None
    piece_bytes: int = 32 * 2**20
    id_type: str = "bigint"

    def __post_init__(self) -> None:
        _require(self.piece_bytes > 1, "piece_bytes must be at least 2")
        _require(
            self.id_type in ("bigint", "string"), "id_type must be bigint or string"
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for computing features from member activity.

    `as_of` is only the end date for tenure: it does not filter activity. Keywords match literally
    unless `regex_keywords` is set, which treats them as Java regular expressions. An incremental
    refresh partitions members into `buckets` and rewrites only the buckets affected by a load.
    """

    as_of: date = field(default_factory=date.today)
    recent_days: int = 30
    categories: Mapping[str, Sequence[str]] = field(default_factory=CATEGORIES.copy)
    conditions: Mapping[str, str] = field(default_factory=CONDITIONS.copy)
    regex_keywords: bool = False
    buckets: int = 32

    def __post_init__(self) -> None:
        _require(self.recent_days > 0, "recent_days must be positive")
        _require(self.buckets > 0, "buckets must be positive")
        for name in (*self.categories, *self.conditions):
            _require(name.isidentifier(), f"{name!r} cannot be part of a column name")
        _require("total" not in self.categories, "a category cannot be named 'total'")
        for category, keywords in self.categories.items():
            _require(
                not isinstance(keywords, str) and all(keywords),
                f"category {category!r} needs a list of non-empty keywords",
            )

    @property
    def counting_rules(self) -> str:
        """The settings that affect running totals, as JSON. Totals merge only if these match."""
        rules = asdict(self)
        del rules["as_of"], rules["buckets"]
        return json.dumps(rules)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with L2 regularization.

    Minimizes summed log-loss plus `penalty` times half the squared norm of the standardized weights.
    """

    name: ClassVar[str] = "Logistic Regression"
    penalty: float = 1.0
    max_passes: int = 1000

    def __post_init__(self) -> None:
        _require(self.penalty > 0, "penalty must be positive")


@dataclass(frozen=True)
class RandomForest:
    """Random forest with balanced class weights."""

    name: ClassVar[str] = "Random Forest"
    trees: int = 100
    depth: int = 10


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees trained with log-loss."""

    name: ClassVar[str] = "Gradient Boosting"
    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.1


@dataclass(frozen=True)
class MultilayerPerceptron:
    """MLP with early stopping after `patience` iterations without validation improvement."""

    name: ClassVar[str] = "MLP"
    hidden_layers: Sequence[int] = (100, 50)
    max_passes: int = 1000
    patience: int = 10
    held_out_fraction: float = 0.1


Learner = Logistic | RandomForest | GradientBoosting | MultilayerPerceptron
MODEL_FAMILIES = {
    "logistic": Logistic,
    "forest": RandomForest,
    "boosting": GradientBoosting,
    "network": MultilayerPerceptron,
}


@dataclass(frozen=True)
class TrainingSettings:
    """Candidate models and data split settings. The order of `learners` breaks ties."""

    learners: Sequence[Learner] = (
        Logistic(),
        RandomForest(),
        GradientBoosting(),
        MultilayerPerceptron(),
    )
    test_fraction: float = 0.2
    cross_validate: bool = True
    folds: int = 5
    seed: int = 42
    parallel_fits: int = 8

    def __post_init__(self) -> None:
        names = [learner.name for learner in self.learners]
        _require(
            0 < len(names) == len(set(names)),
            "list each model family once, and at least one",
        )
        _require(0 < self.test_fraction < 1, "test_fraction must lie between 0 and 1")
        _require(self.folds >= 2, "folds must be at least 2")
        _require(self.parallel_fits >= 1, "parallel_fits must be at least 1")


@dataclass(frozen=True)
class EvaluationSettings:
    """The metric used to tune the decision threshold, and the baselines for model comparison."""

    objective: str = "f1"
    default_threshold: float = 0.5
    baseline_auc: float = 0.501202

    def __post_init__(self) -> None:
        _require(
            self.objective in METRICS, f"objective must be one of {', '.join(METRICS)}"
        )


@dataclass(frozen=True)
class OutreachSettings:
    """Campaign cost and revenue assumptions, and the search range for the outreach list size.

    Candidate sizes are the multiples of `size_step` below `size_limit` (None means no limit). If
    there are too few members for any candidate, `fallback_size` is used. Setting `fixed_size` skips
    the search. The list is written as a single file unless `members_per_file` splits it.
    """

    cost_per_outreach: float = 10
    revenue_per_retained: float = 1000
    retention_percent: float = 30
    size_step: int = 50
    size_limit: int | None = 1500
    fallback_size: int = 200
    fixed_size: int | None = None
    members_per_file: int | None = None

    def __post_init__(self) -> None:
        _require(self.size_step > 0, "size_step must be positive")
        _require(self.fallback_size > 0, "fallback_size must be positive")
        _require(
            self.fixed_size is None or self.fixed_size >= 0,
            "fixed_size cannot be negative",
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings for an analysis run."""

    files: FileSettings = FileSettings()
    features: FeatureSettings = field(default_factory=FeatureSettings)
    training: TrainingSettings = TrainingSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    outreach: OutreachSettings = OutreachSettings()

    @classmethod
    def from_file(cls, file: Traversable) -> Settings:
        """Read settings from a JSON file, given as a `Path` or a package resource."""
        return cls.from_dict(json.loads(file.read_text(encoding="utf-8")))

    @classmethod
    def from_dict(cls, sections: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Build settings from parsed JSON, using defaults for omitted values."""
        unknown_sections = sections.keys() - {section.name for section in fields(cls)}
        _require(
            not unknown_sections,
            f"unknown settings sections: {', '.join(sorted(unknown_sections))}",
        )

        features = dict(sections.get("features", {}))
        if "as_of" in features:
            features["as_of"] = date.fromisoformat(features["as_of"])

        training = dict(sections.get("training", {}))
        if "learners" in training:
            learner_configs = training["learners"]
            _require(
                learner_configs.keys() <= MODEL_FAMILIES.keys(),
                f"learners are {', '.join(MODEL_FAMILIES)}",
            )
            training["learners"] = tuple(
                MODEL_FAMILIES[key](**params) for key, params in learner_configs.items()
            )

        return cls(
            FileSettings(**sections.get("files", {})),
            FeatureSettings(**features),
            TrainingSettings(**training),
            EvaluationSettings(**sections.get("evaluation", {})),
            OutreachSettings(**sections.get("outreach", {})),
        )
