"""Lookup key sets of the lead imports.

* parties a lead may name: status exactly ``A`` and created inside the
  recency window;
* product groups a lead may name: those with a row whose language is
  exactly ``US``;
* existing lead numbers: created inside the recency window.

Filters and the column choice are pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, Clock


def party_keys(parties: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """``party_id`` of active parties created inside the window (unique key)."""
    return parties.filter((F.col("status") == "A") & clock.recent("creation_date")).select("party_id")


def product_group_keys(product_groups: DataFrame, language: str = "US") -> DataFrame:
    """Distinct ``prod_group_id`` having a row in ``language`` (exact match)."""
    return product_groups.filter(F.col("language") == language).select("prod_group_id").distinct()


def existing_lead_keys(existing_leads: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Distinct ``lead_number`` of existing leads created inside the window."""
    return existing_leads.filter(clock.recent("creation_date")).select("lead_number").distinct()
