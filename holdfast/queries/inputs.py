"""Shared query inputs: source tables, user settings and commonly derived DataFrames."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.examples import LabelledDataset
from holdfast.operators.features import build_feature_table
from holdfast.operators.members import labelled_members, with_cohort
from holdfast.operators.scores import join_member_scores, get_valid_scores
from holdfast.operators.splits import with_sides
from holdfast.session import new_work_dir
from holdfast.settings import FeatureSettings, Settings
from holdfast.sources.tables import Logs, read_logs, read_table

# By default, compute tenure as of the sample's extract date so that results are reproducible.
EXTRACT_DATE = date(2025, 7, 16)
SETTINGS = Settings(features=FeatureSettings(as_of=EXTRACT_DATE))

SNAPSHOT_MONTHS = 6


@dataclass(frozen=True)
class QueryInputs:
    """Provides access to a directory of source tables using the given settings."""

    spark: SparkSession
    tables: str
    settings: Settings = SETTINGS

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name, self.settings.files.id_type)

    def logs(self) -> Logs:
        return read_logs(self.spark, self.tables, self.settings.files.id_type)

    def work_folder(self, purpose: str) -> str:
        return new_work_dir(self.spark, purpose)

    def call_list_size(self) -> int:
        """Return the size to use for call lists that are not optimised for profit."""
        outreach = self.settings.outreach
        return (
            outreach.fallback_size
            if outreach.fixed_size is None
            else outreach.fixed_size
        )

    def features(self) -> DataFrame:
        """Build the feature table without writing it to storage."""
        return build_feature_table(
            self.table("members"), self.logs(), self.settings.features
        )

    def examples(self) -> LabelledDataset:
        """Return the labelled feature rows, split into training and test sets by signup cohort."""
        return LabelledDataset(self.features(), self.settings.training.test_fraction)

    def labelled(self) -> DataFrame:
        """Return the members with a unique ID and a valid label."""
        return labelled_members(self.table("members"))

    def split(self) -> DataFrame:
        """Return the labelled members with their train/test assignment."""
        return with_sides(
            with_cohort(self.labelled()), self.settings.training.test_fraction
        )

    def with_split(self, members_df: DataFrame) -> DataFrame:
        """Add `split` to a DataFrame of unique members. It is null if there is no valid label."""
        return members_df.join(
            self.split().select("member_id", "split"), "member_id", "left"
        )

    def all_scores(self) -> DataFrame:
        """Return all valid precomputed scores, including IDs missing from the label table."""
        return get_valid_scores(self.table("model_scores"))

    def labelled_scores(self, *extra_cols: str) -> DataFrame:
        """Return valid precomputed scores for labelled members, with `churn` and `extra_cols`."""
        members_df = self.labelled().select("member_id", "churn", *extra_cols)
        return join_member_scores(self.table("model_scores"), members_df)

    def split_scores(self) -> DataFrame:
        """Return the labelled scores with each member's `outreach` and `split`."""
        members_df = self.split().select("member_id", "churn", "outreach", "split")
        return join_member_scores(self.table("model_scores"), members_df)


def query(answer: Callable[[QueryInputs], DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a `QueryInputs` function so it takes `(spark, tables)` and optional `settings`."""

    @wraps(answer, assigned=("__module__", "__name__", "__qualname__", "__doc__"))
    def wrapper(
        spark: SparkSession, tables: str, settings: Settings = SETTINGS
    ) -> DataFrame:
        return answer(QueryInputs(spark, tables, settings))

    del wrapper.__wrapped__
    return wrapper


def snapshot_dates(as_of: date) -> list[date]:
    """Return the month-end dates of the `SNAPSHOT_MONTHS` months before the `as_of` month."""
    as_of_index = as_of.year * 12 + as_of.month - 1
    year_months = (
        divmod(index, 12) for index in range(as_of_index - SNAPSHOT_MONTHS, as_of_index)
    )
    return [
        date(year, month + 1, monthrange(year, month + 1)[1])
        for year, month in year_months
    ]
