"""Extract numeric claims such as '-3.5 °C' from text and validate them against daily measures."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.measures import MEASURES, DISPLAY_UNITS, tenths
from skyledger.functions.rules import first_matching_rule

_MINUS_SIGN = "−"
_UNITS = list(dict.fromkeys(DISPLAY_UNITS.values()))
# The lookbehind and possessive quantifiers keep matching linear on long digit strings.
CLAIM_PATTERN = rf"[-{_MINUS_SIGN}]?+\d(?<!\d\d)\d*+(?:\.\d++)? ?(?:{'|'.join(_UNITS)})"


def extract_claims(text: Column) -> Column:
    """Extract all numeric claims in `text` as an array of (`tenths`, `unit`) structs."""

    def parse_claim(claim_text: Column) -> Column:
        number = F.btrim(claim_text, F.lit(" " + "".join(_UNITS)))
        # Appending an exponent scales the decimal exactly, unlike floating-point multiplication.
        scaled = F.concat(
            F.replace(number, F.lit(_MINUS_SIGN), F.lit("-")), F.lit("e1")
        )
        unit = first_matching_rule({unit: claim_text.endswith(unit) for unit in _UNITS})
        return F.struct(scaled.cast("double").alias("tenths"), unit.alias("unit"))

    return F.transform(F.regexp_extract_all(text, F.lit(CLAIM_PATTERN), 0), parse_claim)


def is_supported(claim: Column, measures: Iterable[str] = MEASURES) -> Column:
    """Check whether any of `measures` has the claim's unit and differs by less than 0.05."""
    matches = (
        (claim["unit"] == DISPLAY_UNITS[measure])
        & (F.abs(claim["tenths"] - tenths(measure)) < 0.5)
        for measure in measures
    )
    return F.coalesce(reduce(or_, matches), F.lit(False))
