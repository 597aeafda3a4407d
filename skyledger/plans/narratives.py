"""Generate, validate and maintain narratives. Jobs run on a copy of the archived narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_BATCH_SIZE
from skyledger.jobs import narrative_upkeep
from skyledger.jobs.narrate import NarrationSettings, narrate_pending, save_replies
from skyledger.models import WeatherModels
from skyledger.narration import backlog, meaning, prompts, replies, review, template
from skyledger.operators.mart import city_station_days
from skyledger.schemas import CITY_DAY
from skyledger.sources.archive import Archive
from skyledger.sources.restore import restore_warehouse
from skyledger.sources.warehouse import Warehouse


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station-days that have no stored narrative."""
    models = WeatherModels.from_archive(spark, data_dir)
    return backlog.pending_records(
        models.station_days, models.read("weather_narratives")
    )


def next_pending_batch(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the next batch of records with no narrative for their city and date, oldest first."""
    models = WeatherModels.from_archive(spark, data_dir)
    narratives = models.read("weather_narratives")
    return backlog.next_pending_batch(models.mart_daily_weather, narratives, size)


def narrative_prompts(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Batch the full backlog into model requests, and build the prompt for each."""
    models = WeatherModels.from_archive(spark, data_dir)
    pending = backlog.narration_backlog(
        models.station_days, models.read("weather_narratives")
    )
    return prompts.describe_prompts(
        prompts.build_prompts(prompts.assign_batches(pending, size))
    )


def template_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short, deterministic narrative for every station-day without an LLM."""
    return template.template_narratives(
        WeatherModels.from_archive(spark, data_dir).station_days
    )


def narrate_pending_days(
    spark: SparkSession,
    data_dir: str,
    settings: NarrationSettings = NarrationSettings(),
) -> DataFrame:
    """Generate narratives for the backlog with an LLM (a stub by default); return the new rows."""
    warehouse = restore_warehouse(Archive(spark, data_dir), "weather_narratives")
    station_days = WeatherModels.from_archive(spark, data_dir).station_days
    return narrate_pending(warehouse, station_days, settings).appended


def narrate_city_days(
    spark: SparkSession,
    data_dir: str,
    settings: NarrationSettings = NarrationSettings(),
) -> DataFrame:
    """Generate narratives for all stations in each city-day that has none; return the new rows."""
    warehouse = restore_warehouse(Archive(spark, data_dir), "weather_narratives")
    models = WeatherModels.from_archive(spark, data_dir)
    station_days = city_station_days(models.daily_measures, models.int_target_stations)
    return narrate_pending(warehouse, station_days, settings, CITY_DAY).appended


def checked_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station-day with one validated narrative, falling back to the template."""
    models = WeatherModels.from_archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    narratives = models.read("weather_narratives")
    return narrative_upkeep.publish_daily_reports(warehouse, models, narratives)


def accept_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the valid narratives from the logged model responses, and return the new rows."""
    archive = Archive(spark, data_dir)
    warehouse = restore_warehouse(archive, "weather_narratives")
    return save_replies(warehouse, archive.read("model_replies"))


def rejected_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected model calls and response items, with their rejection reasons."""
    model_calls = Archive(spark, data_dir).read("model_replies")
    return replies.rejected_items(replies.parse_responses(model_calls))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days to retry: those sent to a model that never got a valid narrative."""
    read = Archive(spark, data_dir).read
    return replies.unanswered_requests(
        read("model_replies"), read("weather_narratives")
    )


def narrative_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the numbers in each stored narrative against the mart."""
    models = WeatherModels.from_archive(spark, data_dir)
    return review.fact_check(models.read("weather_narratives"), models.station_days)


def narrative_meaning_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored narrative's numeric and qualitative claims against its station-day."""
    models = WeatherModels.from_archive(spark, data_dir)
    return meaning.summarize_verdicts(
        models.read("weather_narratives"), models.station_days
    )


def narrative_statement_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement in the stored narratives, with its subject and verification result."""
    models = WeatherModels.from_archive(spark, data_dir)
    return meaning.verify_statements(
        models.read("weather_narratives"), models.station_days
    )


def narrative_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each LLM's stored narratives violate the prompt rules."""
    models = WeatherModels.from_archive(spark, data_dir)
    return review.rule_audit(
        models.read("weather_narratives"), models.mart_daily_weather
    )


def narrative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report narrative coverage per city and month."""
    models = WeatherModels.from_archive(spark, data_dir)
    return backlog.narrative_coverage(
        models.station_days, models.read("weather_narratives")
    )


def narrative_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of narratives per model and month for manual review."""
    return review.review_sample(
        Archive(spark, data_dir).read("weather_narratives"), seed=seed
    )


def compact_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate narratives to one per existing station-day, and return the cleaned table."""
    warehouse = restore_warehouse(Archive(spark, data_dir), "weather_narratives")
    station_days = WeatherModels.from_archive(spark, data_dir).station_days
    return narrative_upkeep.deduplicate_narratives(warehouse, station_days)


def refresh_stale_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate and list the narratives made stale by late-arriving or corrected readings."""
    warehouse = restore_warehouse(Archive(spark, data_dir), "weather_narratives")
    models = WeatherModels.from_archive(spark, data_dir)
    return narrative_upkeep.refresh_stale_narratives(warehouse, models).drop("city")
