"""The topic catalog: usually a small table of titles and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogs up to this many rows are broadcast to joins; larger ones are shuffled.
MAX_BROADCAST_CATALOG = 100_000


def catalog_side(titles: DataFrame, rows: int) -> DataFrame:
    """``titles`` as the side of a join, broadcast when ``rows`` allow it."""
    return F.broadcast(titles) if rows <= MAX_BROADCAST_CATALOG else titles
