"""Policies from one nested mapping, such as a parsed configuration file."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from article_lake.policy import Enrichment, Retention

#: Settings that hold a number of days, with the field each one fills. The archive's own limit is the end of
#: the cold tier.
RETENTION_DAYS = {
    "hot_data_days": "hot_days",
    "warm_data_days": "warm_days",
    "cold_data_days": "cold_days",
    "analytical_data_days": "cold_days",
}
ENRICHMENT_SWITCHES = ("enabled", "entities", "sentiment", "topics", "keywords")


def _section(settings: Mapping[str, Any], name: str, known: Mapping | tuple) -> Mapping[str, Any]:
    """One section of ``settings``; a name in it that means nothing is more likely a slip than an extra."""
    section = settings.get(name) or {}
    unknown = set(section) - set(known)
    if unknown:
        raise ValueError(f"unknown settings in {name}: {', '.join(sorted(unknown))}")
    return section


def retention(settings: Mapping[str, Any]) -> Retention:
    """Age limits from ``settings["retention"]``; what is not set keeps its default."""
    days = {}
    for name, value in _section(settings, "retention", RETENTION_DAYS).items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 0:
            raise ValueError(f"retention.{name} must be a number of days, not {value!r}")
        days[RETENTION_DAYS[name]] = value
    return Retention(**days)


def enrichment(settings: Mapping[str, Any]) -> Enrichment:
    """Switches from ``settings["enrichment"]``; what is not set stays on."""
    section = _section(settings, "enrichment", ENRICHMENT_SWITCHES)
    for name, value in section.items():
        if not isinstance(value, bool):
            raise ValueError(f"enrichment.{name} must be true or false, not {value!r}")
    return Enrichment(**section)
