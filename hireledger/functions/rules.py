"""Business rules: which jobs count as open inventory, and which records the warehouse retains."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs closed before the retention cutoff are archived; contacts and submittals before their cutoffs are not loaded.
RETENTION_CUTOFF = date(2020, 1, 1)
FIRST_CONTACT_YEAR = 2021
FIRST_SUBMITTAL_DATE = date(2023, 1, 1)

# Open inventory filters: the values to exclude and the lines of business to include.
OWN_NAME = "OwnCo"
INACTIVE_STATUSES = ("Closed", "On Hold", "Hold")
PROSPECTING_KEYWORDS = ("funnel",)
TEST_ACCOUNT_KEYWORDS = ("test", "training")
LINES_OF_BUSINESS = (
    "RPO",
    "HRPO",
    "Permanent",
    "Consulting",
    "Retained",
    "Internal Recruitment",
)


@dataclass(frozen=True)
class FilterRules:
    """Per-column allowlists, denylists and denied substrings.

    Matching is case-insensitive but whitespace-sensitive. Nulls fail an allowlist and pass both kinds of deny rule.
    """

    allow: Mapping[str, Sequence[str]] = field(default_factory=dict)
    deny: Mapping[str, Sequence[str]] = field(default_factory=dict)
    deny_like: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The columns referenced by the rules."""
        return list({**self.allow, **self.deny, **self.deny_like})

    def passed(self) -> Column:
        """Return a predicate that is true for rows satisfying every rule and is never null."""

        def is_in(column: str, values: Sequence[str]) -> Column:
            return (
                F.lower(column)
                .isin([value.lower() for value in values])
                .eqNullSafe(True)
            )

        conditions = [is_in(column, values) for column, values in self.allow.items()]
        conditions += [~is_in(column, values) for column, values in self.deny.items()]
        conditions += [
            ~F.lower(column).contains(substring.lower()).eqNullSafe(True)
            for column, substrings in self.deny_like.items()
            for substring in substrings
        ]
        return reduce(operator.and_, conditions, F.lit(True))


def inventory_rules(own_name: str = OWN_NAME) -> FilterRules:
    """Build the filter rules for active client jobs. Accounts whose name contains ``own_name`` are excluded as internal."""
    return FilterRules(
        allow={"record_type_name": LINES_OF_BUSINESS},
        deny={"status": INACTIVE_STATUSES},
        deny_like={
            "name": PROSPECTING_KEYWORDS,
            "company_name": (*TEST_ACCOUNT_KEYWORDS, own_name),
        },
    )


INVENTORY = inventory_rules()


def is_retained(column: str = "closed_date", cutoff: date = RETENTION_CUTOFF) -> Column:
    """Return whether the closed date is null or falls on or after the retention cutoff."""
    return F.col(column).isNull() | (F.col(column) >= cutoff)
