"""Narrowing a cell table to some sites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def for_sites(
    df: DataFrame, sites: Iterable[str] | DataFrame | None, column: str = "Site"
) -> DataFrame:
    """Rows whose site is one of ``sites``, matched exactly.

    ``None`` keeps every row with a non-NULL site. A list becomes an ``IN``
    filter; a DataFrame with a ``Site`` column becomes a semi join, for site
    lists too long for a literal. A NULL site never matches.
    """
    if sites is None:
        return df.where(F.col(column).isNotNull())
    if isinstance(sites, DataFrame):
        keys = sites.select(F.col(sites.columns[0]).alias("_site")).where(
            F.col("_site").isNotNull()
        )
        return df.join(keys, df[column] == keys["_site"], "left_semi")
    wanted = list(sites)
    return df.where(F.col(column).isin(wanted))
