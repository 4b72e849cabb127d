"""Active supplier links of sites on the run day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.operators.filters import filter_valid_at

LINK_COLUMNS = ["site_id", "link_count", "first_valid_from", "last_valid_to"]


def active_links_all_sites(site_link: DataFrame, as_of) -> DataFrame:
    """Per site: links whose raw validity contains midnight of the run day, with their date span.

    Sites with no active link give no row.
    """
    return (
        filter_valid_at(site_link, as_of)
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("link_count"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_to").alias("last_valid_to"),
        )
    )


def active_links_report(site_link: DataFrame, site_id: int, as_of) -> DataFrame:
    """Count and date span of one site's active links: at most one row."""
    return active_links_all_sites(site_link.where(F.col("site_id") == int(site_id)), as_of)
