"""Daily reports: each station-day's weather with one validated narrative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_literal, utc_now
from skyledger.functions.measures import MEASURES
from skyledger.functions.rules import first_matching_rule
from skyledger.narration.claims import extract_claims, is_supported
from skyledger.narration.review import broken_text_rules
from skyledger.narration.template import TEMPLATE_MODEL_NAME, template_text
from skyledger.operators.joins import (
    join_per_station,
    salted_join,
    hint_shuffle_join,
    build_sized_bloom_filter,
)
from skyledger.schemas import STATION_DAY


def validate_candidates(
    narratives: DataFrame, daily_weather: DataFrame, target_stations: DataFrame
) -> DataFrame:
    """Return the narratives that match a station-day, with any failed checks in `reasons`."""
    cities = target_stations.groupBy("station_id").agg(
        F.collect_set("city").alias("cities")
    )
    prefiltered_days = daily_weather.filter(
        build_sized_bloom_filter(narratives, STATION_DAY)
    )
    facts = join_per_station(prefiltered_days.select(*STATION_DAY, *MEASURES), cities)
    failure_conditions = {
        "unsupported": F.exists(
            extract_claims(F.col("narrative")), lambda claim: ~is_supported(claim)
        ),
        **broken_text_rules(),
        "altered_keys": ~F.array_contains("cities", F.col("city")),
    }
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    candidates = salted_join(
        narratives, hint_shuffle_join(facts), STATION_DAY, ["generated_at"]
    )
    return candidates.select(*narratives.columns, reasons.alias("reasons"))


def build_daily_reports(daily_weather: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each station-day to its latest valid narrative, falling back to the template text.

    Ties are broken by model name, then text. `origin` is 'stored' if the day has a valid
    narrative, 'replaced' if it has only invalid ones, and 'filled' if it has none.
    """
    is_valid = F.size("reasons") == 0
    age = timestamp_literal(utc_now()) - F.col("generated_at")
    sort_key = F.struct(age.alias("age"), "model_name", "narrative", "generated_at")
    best_per_day = candidates.groupBy(STATION_DAY).agg(
        F.min(F.when(is_valid, sort_key)).alias("best"),
        F.count_if(~is_valid).alias("withheld"),
    )
    origin = first_matching_rule(
        {"stored": F.col("best").isNotNull(), "replaced": F.col("withheld") > 0},
        otherwise="filled",
    )
    return daily_weather.join(
        hint_shuffle_join(best_per_day), STATION_DAY, "left"
    ).select(
        *daily_weather.columns,
        F.coalesce("best.narrative", template_text()).alias("narrative"),
        F.coalesce("best.model_name", F.lit(TEMPLATE_MODEL_NAME)).alias("model_name"),
        "best.generated_at",
        origin.alias("origin"),
        F.coalesce("withheld", F.lit(0)).alias("withheld_count"),
    )
