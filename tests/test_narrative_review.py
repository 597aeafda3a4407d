"""Tests for validating and maintaining stored narratives. The narrative texts are synthetic."""

from __future__ import annotations
from datetime import datetime

from skyledger import schemas
from skyledger.jobs.narrative_upkeep import (
    deduplicate_narratives,
    publish_daily_reports,
    refresh_stale_narratives,
)
from skyledger.models import WeatherModels
from skyledger.narration.meaning import summarize_verdicts, verify_statements
from skyledger.plans import narratives
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize
from skyledger.sources.archive import Archive
from skyledger.sources.restore import restore_warehouse
from tests.builders import (
    day,
    make_inventory_line,
    make_mart_df,
    make_observation,
    collect_sorted_rows,
    make_station_line,
    write_archive,
)
from tests.interruptions import stopped_before_changing

TIMESTAMP = datetime(2024, 5, 1)
SAMPLE_DAY = {
    "tmax_c": 5.5,
    "tmin_c": -3.0,
    "precipitation_mm": 2.0,
    "snowfall_mm": 0.0,
}
SAMPLE_DAY_VERDICTS = {
    "It peaked at 5.5°C after dipping to −3°C.": "supported",
    "It peaked at -3.0°C after dipping to 5.5°C.": "contradicted",
    "St. Cloud ranged from 5.5 °C to -3.0 °C. In all, 2 mm fell.": "supported",
    "The thermometer moved between -3.0°C and 5.6°C.": "contradicted",
    "Fresh snow measured 2.0 mm.": "contradicted",
    "The gauge stayed dry.": "contradicted",
    "Nothing fell into the gauge.": "contradicted",
    "It rained, but it didn't snow. There was frost.": "supported",
    "Wind averaged 2.0 m/s.": "unverifiable",
    "The high was 5.5 °C. Skies were sunny.": "unverifiable",
    "Snow depth was not available.": "unverifiable",
    "Locals enjoyed the afternoon.": "unverifiable",
    "The high was not 5.5 °C.": "unverifiable",
    "The daily report calls it dry.": "contradicted",
    "It rained for 3 hours.": "unverifiable",
    "This is the daily report for St. Cloud.": "no_claims",
    "": "no_claims",
}
DRY_DAY = {"tmax_c": 10.0, "tmin_c": 2.0, "tavg_c": 6.3, "precipitation_mm": 0.0}
DRY_DAY_VERDICTS = {
    "Temperatures fell from a high of 10.0 °C to a low of 2.0 °C.": "supported",
    "The high and low were 10.0 °C and 2.0 °C.": "supported",
    "The high stayed below 15 °C.": "supported",
    "It was a rain-free day.": "supported",
    "Temperatures remained above freezing, with no precipitation.": "supported",
    "The mercury stayed between 0 °C and 15 °C.": "supported",
    "Less than 1 mm of rain fell.": "supported",
    "Temperatures ranged from a low of 10.0 °C to a high of 2.0 °C.": "contradicted",
    "The warmest reading was 2.0 °C and the coldest was 10.0 °C.": "contradicted",
    "The minimum and maximum temperatures were 10.0 °C and 2.0 °C, respectively.": "contradicted",
    "The temperature dropped below zero.": "contradicted",
    "Temperatures stayed under 5 °C.": "contradicted",
    "The day was not rain-free.": "contradicted",
    "This is the daily report of a tornado.": "unverifiable",
    "The mean temperature was 6 °C.": "unverifiable",
    "The temperature was 2.0 °C.": "unverifiable",
    "The high was 8.0 °C above the low.": "unverifiable",
    "The low was 2.0 °C below freezing.": "unverifiable",
    "The low was minus 2.0 °C.": "unverifiable",
    "The high and the low differed by 8.0 °C.": "unverifiable",
    "The high and low averaged 6.0 °C.": "unverifiable",
    "Yesterday the high was 7.0 °C and the low was 1.0 °C.": "unverifiable",
    "Rain was forecast, but it stayed dry.": "unverifiable",
    "Was the high 2.0 °C?": "unverifiable",
    "high " * 20_000 + "rain 10.0 °C": "unverifiable",
}


def make_narratives_df(spark, texts):
    rows = [("St. Cloud", "XX1", day(0), text, text, TIMESTAMP) for text in texts]
    return spark.createDataFrame(rows, schemas.NARRATIVES)


def test_review_assigns_expected_verdicts(spark):
    days_df = make_mart_df(spark, [{"observation_date": day(0), **SAMPLE_DAY}])
    reviewed_df = summarize_verdicts(
        make_narratives_df(spark, SAMPLE_DAY_VERDICTS), days_df
    )
    assert (
        dict(collect_sorted_rows(reviewed_df, "model_name", "verdict"))
        == SAMPLE_DAY_VERDICTS
    )
    unmatched_df = summarize_verdicts(
        make_narratives_df(spark, ["It rained."]), days_df.limit(0)
    )
    assert collect_sorted_rows(unmatched_df, "verdict", "problem") == [
        ("no_station_day", "It rained.")
    ]


def test_each_number_is_matched_to_its_measure_or_marked_unverifiable(spark):
    days_df = make_mart_df(spark, [{"observation_date": day(0), **DRY_DAY}])
    reviewed_df = summarize_verdicts(
        make_narratives_df(spark, DRY_DAY_VERDICTS), days_df
    )
    assert (
        dict(collect_sorted_rows(reviewed_df, "model_name", "verdict"))
        == DRY_DAY_VERDICTS
    )


def test_report_uses_latest_valid_narrative_or_falls_back_to_template(
    spark, warehouse, tmp_path
):
    valid_text = "It was mild. The high was 5.5 °C."
    later_timestamp = datetime(2024, 6, 1)
    archive_dir = write_archive(
        tmp_path,
        configured_stations=[("Alpha", "XX1"), ("Beta", "XX1")],
        station_lines=[make_station_line("XX1")],
        inventory_lines=[make_inventory_line("XX1", "TMAX")],
        raw_observations=[
            make_observation("XX1", day(n), "TMAX", 55) for n in range(3)
        ],
        weather_narratives=[
            ("Alpha", "XX1", day(0), valid_text, "b", TIMESTAMP),
            ("Beta", "XX1", day(0), valid_text, "a", TIMESTAMP),
            (
                "Alpha",
                "XX1",
                day(0),
                valid_text.replace("5.5", "5.6"),
                "a",
                later_timestamp,
            ),
            *[("alpha", "XX1", day(1), "Sunny, wind missing.", "a", TIMESTAMP)] * 2,
            ("Alpha", "XX9", day(1), "No such station.", "a", TIMESTAMP),
        ],
    )
    models = WeatherModels.from_archive(spark, archive_dir)
    reports_df = publish_daily_reports(
        warehouse, models, models.read("weather_narratives")
    )
    template_text = (
        "This is the daily report for Alpha. The station recorded a high of 5.5 °C."
    )
    assert collect_sorted_rows(
        reports_df, "observation_date", *reports_df.columns[-5:]
    ) == [
        (day(0), valid_text, "a", TIMESTAMP, "stored", 1),
        (day(1), template_text, "template", None, "replaced", 2),
        (day(2), template_text, "template", None, "filled", 0),
    ]
    all_rules = [
        "wrong_length",
        "invented_conditions",
        "mentions_nulls",
        "altered_keys",
    ]
    withheld_reasons = collect_sorted_rows(
        warehouse.read("withheld_narratives"), "reasons"
    )
    assert withheld_reasons == [(["unsupported"],), (all_rules,), (all_rules,)]


def test_each_statement_gets_its_own_verdict(spark):
    days_df = make_mart_df(spark, [{"observation_date": day(0), **SAMPLE_DAY}])
    text = "The high was 5.5 °C and the low 5.5 °C. Fog lingered."
    verdicts_df = verify_statements(make_narratives_df(spark, [text]), days_df)
    assert collect_sorted_rows(verdicts_df, "statement_no", "subject", "verdict") == [
        (1, "high", "supported"),
        (2, "low", "contradicted"),
        (3, "unmeasured_condition", "unverifiable"),
    ]


def test_review_covers_all_narratives_and_matches_statement_counts(spark, awkward_dir):
    stored_df = Archive(spark, awkward_dir).read("weather_narratives")
    reviewed_rows = narratives.narrative_meaning_review(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in reviewed_rows) == collect_sorted_rows(
        stored_df, *STATION_DAY
    )
    statements_df = narratives.narrative_statement_verdicts(spark, awkward_dir)
    verdict_counts = dict(statements_df.groupBy("verdict").count().collect())
    for verdict in ("supported", "contradicted", "unverifiable"):
        assert (
            sum(row[f"{verdict}_count"] for row in reviewed_rows)
            == verdict_counts[verdict]
        )


def test_deduplication_row_counts_reconcile_after_interruption(spark, awkward_dir):
    warehouse = restore_warehouse(Archive(spark, awkward_dir), "weather_narratives")
    days_df = materialize(
        WeatherModels.from_archive(spark, awkward_dir).station_days, "days"
    )
    count_before = warehouse.read("weather_narratives").count()
    with stopped_before_changing("weather_narratives"):
        deduplicate_narratives(warehouse, days_df)
    assert warehouse.read("weather_narratives").count() == count_before

    deduplicated_rows = collect_sorted_rows(deduplicate_narratives(warehouse, days_df))
    assert (
        collect_sorted_rows(deduplicate_narratives(warehouse, days_df))
        == deduplicated_rows
    )
    removed_counts = dict(
        warehouse.read("removed_narratives").groupBy("reason").sum("copies").collect()
    )
    assert removed_counts.keys() == {"orphaned", "superseded"}
    assert len(deduplicated_rows) + sum(removed_counts.values()) == count_before
