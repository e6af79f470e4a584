"""Batch jobs that read their inputs from given locations and keep result tables up to date.

Table writes are atomic, so every job is safe to rerun after a failure or a success.
"""

from __future__ import annotations

from collections.abc import Mapping

from alongside import __version__
from alongside.days import DateRange


def build_run_metadata(
    description: str,
    sources: Mapping,
    parameters: Mapping,
    days: DateRange,
    labels: Mapping[str, str] | None,
) -> dict:
    """Build the table properties that record the lineage of a job run."""
    return {
        "description": description,
        "library_version": __version__,
        "sources": dict(sources),
        "parameters": dict(parameters),
        "last_processed": days.describe(),
        "labels": dict(labels or {}),
    }
