"""File names and schemas of the four input feeds."""

from __future__ import annotations

from dataclasses import dataclass

# Data type of each input column. A column has the same type in every feed that contains it.
COLUMN_TYPES = {
    "member_id": "bigint",
    "churn": "int",
    "signup_date": "date",
    "outreach": "int",
    "url": "string",
    "title": "string",
    "description": "string",
    "event_type": "string",
    "ts": "timestamp_ntz",
    "icd_code": "string",
    "diagnosis_date": "date",
}

# CSV header names that differ from the table column name.
_CSV_HEADER_NAMES = {"ts": "timestamp"}


def get_column_types(id_type: str) -> dict[str, str]:
    """Return `COLUMN_TYPES` with the type of `member_id` set to `id_type`."""
    return COLUMN_TYPES | {"member_id": id_type}


@dataclass(frozen=True)
class Feed:
    """An input feed and its target table."""

    table: str
    file_name: str
    columns: tuple[str, ...]

    def schema(self, id_type: str) -> str:
        """Return the target table's schema as a DDL string."""
        column_types = get_column_types(id_type)
        return ", ".join(
            [
                "file_id bigint",
                *(f"{name} {column_types[name]}" for name in self.columns),
            ]
        )

    @property
    def headings(self) -> dict[str, str]:
        """The expected CSV header name for each column."""
        return {
            column: _CSV_HEADER_NAMES.get(column, column) for column in self.columns
        }


FEEDS = (
    Feed(
        "members", "churn_labels.csv", ("member_id", "churn", "signup_date", "outreach")
    ),
    Feed(
        "web_visits",
        "web_visits.zip",
        ("member_id", "url", "title", "description", "ts"),
    ),
    Feed("app_usage", "app_usage.csv", ("member_id", "event_type", "ts")),
    Feed("claims", "claims.csv", ("member_id", "icd_code", "diagnosis_date")),
)
