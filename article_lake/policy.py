"""Settings: retention windows, enrichment switches and the category vocabulary."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc

#: The nine category values an article may carry after normalisation.
CATEGORY_VOCABULARY = (
    "politics", "sports", "technology", "business", "entertainment",
    "health", "science", "general", "other",
)

#: The seven categories a classifier can learn; general and other say nothing about content.
CONTENT_CATEGORIES = (
    "politics", "sports", "technology", "business", "entertainment", "health", "science",
)


@dataclass(frozen=True)
class Retention:
    """Age limits of the storage tiers, in days of 24 hours."""

    hot_days: int = 7
    warm_days: int = 30
    cold_days: int = 365


@dataclass(frozen=True)
class Enrichment:
    """Which enrichers run. Readability has no flag of its own and follows ``enabled``."""

    enabled: bool = True
    entities: bool = True
    sentiment: bool = True
    topics: bool = True
    keywords: bool = True
    topics_per_article: int = 3
    keywords_per_article: int = 5


def utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)
