"""Offer-curve arithmetic on the ten (price, MW) points of a cleared offer line."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from wattgrid.schemas import MW_COLUMNS, PRICE_COLUMNS


def offer_total_mw(mw_cols: list[str] = MW_COLUMNS) -> Column:
    """Sum of the MW points, a missing point counting as 0."""
    total = F.lit(0.0)
    for m in mw_cols:
        total = total + F.coalesce(F.col(m), F.lit(0.0))
    return total


def weighted_offer_price(price_cols: list[str] = PRICE_COLUMNS,
                         mw_cols: list[str] = MW_COLUMNS) -> Column:
    """MW-weighted mean price of one offer line.

    Missing prices and missing MW become 0 separately, so a point with MW and
    no price pulls the mean down.  MW are used as given (not differenced).
    NULL when the MW add up to 0.
    """
    weighted = F.lit(0.0)
    for p, m in zip(price_cols, mw_cols):
        weighted = weighted + F.coalesce(F.col(p), F.lit(0.0)) * F.coalesce(F.col(m), F.lit(0.0))
    return F.try_divide(weighted, offer_total_mw(mw_cols))
