"""Convert named conditions to report labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule. Null conditions are treated as false."""
    names = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*names, F.lit(otherwise))
