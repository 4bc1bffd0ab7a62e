"""Implicit-feedback rating of an interaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating per normalised action; any other action rates 0.0.
DEFAULT_ACTION_WEIGHTS = {"view": 0.1, "like": 1.0, "comment": 1.5, "share": 2.0}


def action_rating(action: Column | str, weights: dict[str, float] | None = None) -> Column:
    """Rating of a normalised action from ``weights`` (default above), else 0.0."""
    weights = DEFAULT_ACTION_WEIGHTS if weights is None else weights
    col = F.col(action) if isinstance(action, str) else action
    expr = None
    for name, weight in weights.items():
        expr = (F.when(col == name, F.lit(float(weight))) if expr is None
                else expr.when(col == name, F.lit(float(weight))))
    if expr is None:
        return F.lit(0.0)
    return expr.otherwise(F.lit(0.0))
