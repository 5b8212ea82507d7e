"""Star joins of the fact tables with their dimensions.

Each dimension join goes through ``join_dimension``: the dimension is broadcast only
when its counted size allows, otherwise Spark plans a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.frames import join_dimension


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str], str]]) -> DataFrame:
    """Join a fact frame to each (dimension, key, how) in turn."""
    out = fact
    for dim, key, how in dims:
        out = join_dimension(out, dim, key, how)
    return out


def enriched_transactions(lines: DataFrame, products: DataFrame, demographics: DataFrame, how: str = "left") -> DataFrame:
    """Lines with their product attributes and their household's demographics."""
    return enrich(lines, [(products, "product_id", "left"), (demographics, "household_id", how)])


def enriched_campaigns(
    campaigns: DataFrame, descriptions: DataFrame, demographics: DataFrame, how: str = "left"
) -> DataFrame:
    """Campaign targeting rows with the campaign description and household demographics."""
    return enrich(campaigns, [(descriptions, "campaign_id", "left"), (demographics, "household_id", how)])


def enriched_redemptions(
    redemptions: DataFrame, coupons: DataFrame, products: DataFrame, demographics: DataFrame, how: str = "left"
) -> DataFrame:
    """Redemptions with the products their coupon covers and household demographics.

    A coupon_upc covers many products, so each redemption becomes one row per covered
    product of the same campaign; count redemptions before this join, not after it.
    """
    covered = coupons.select("coupon_upc", "campaign_id", "product_id").distinct()
    return enrich(
        redemptions,
        [(covered, ["coupon_upc", "campaign_id"], "left"), (products, "product_id", "left"), (demographics, "household_id", how)],
    )
