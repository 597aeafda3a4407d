"""Parse station file lines and classify them as loaded, skipped or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import DateWindow
from skyledger.functions.dates import parse_compact_date
from skyledger.functions.rules import first_matching_rule
from skyledger.functions.text import empty_to_null, parse_integer, strip
from skyledger.operators.joins import join_lookup
from skyledger.operators.relational import computed_once
from skyledger.schemas import OBSERVATION_FIELDS

STATION_FILE_SUFFIX = ".csv.gz"
_PARSE_ERRORS = ["bad_date", "bad_value", "too_few_fields"]


def station_file_names(configured_df: DataFrame) -> DataFrame:
    """Return the distinct `file_name` values for the configured stations."""
    file_name = F.concat("station_id", F.lit(STATION_FILE_SUFFIX)).alias("file_name")
    return (
        configured_df.filter(F.col("station_id").isNotNull())
        .select(file_name)
        .distinct()
    )


def filter_lines_in_scope(lines_df: DataFrame, configured_df: DataFrame) -> DataFrame:
    """Keep lines from configured stations' files, regardless of the station ID in each line."""
    file_names_df = station_file_names(configured_df)
    return join_lookup(lines_df, file_names_df, ["file_name"], ["line_no"], "left_semi")


def parse_lines(lines_df: DataFrame, window: DateWindow) -> DataFrame:
    """Drop blank lines and add the eight observation fields and an `outcome` to the rest.

    The outcome is 'loaded', 'outside_window', or a parse error: 'bad_date', 'bad_value' or
    'too_few_fields'. The window is checked right after the date, so a malformed line outside the
    window is skipped rather than rejected. Fields beyond the eighth are ignored.
    """
    field_count = len(OBSERVATION_FIELDS)
    fields = {
        name: F.get("fields", index) for index, name in enumerate(OBSERVATION_FIELDS)
    }
    outcome = first_matching_rule(
        {
            "bad_date": F.col("obs_date").isNull(),
            "outside_window": ~window.contains("obs_date"),
            "bad_value": fields["obs_value"].isNotNull() & F.col("obs_value").isNull(),
            "too_few_fields": F.size("fields") < field_count,
        },
        otherwise="loaded",
    )
    return (
        lines_df.filter(F.col("line").contains(",") | (strip(F.col("line")) != ""))
        .transform(computed_once, fields=F.split("line", ",", field_count + 1))
        .transform(
            computed_once,
            obs_date=parse_compact_date(fields["obs_date"]),
            obs_value=parse_integer(fields["obs_value"], "bigint"),
        )
        .withColumns({name: fields[name] for name in ("station_id", "element")})
        .withColumns(
            {
                n: empty_to_null(fields[n])
                for n in ("mflag", "qflag", "sflag", "obs_time")
            }
        )
        .select(*lines_df.columns, *OBSERVATION_FIELDS, outcome.alias("outcome"))
    )


def loaded_rows(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the observation fields and `extra_columns` of lines with the outcome 'loaded'."""
    return parsed_df.filter(F.col("outcome") == "loaded").select(
        *OBSERVATION_FIELDS, *extra_columns
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, each with its rejection `reason`."""
    malformed_df = parsed_df.filter(F.col("outcome").isin(_PARSE_ERRORS))
    return malformed_df.drop(*OBSERVATION_FIELDS).withColumnRenamed("outcome", "reason")


def summarize_file_loads(parsed_df: DataFrame) -> DataFrame:
    """Return the loaded, rejected and skipped line counts and the loaded date range per file."""
    outcome = F.col("outcome")
    loaded_date = F.when(outcome == "loaded", F.col("obs_date"))
    return parsed_df.groupBy("file_name").agg(
        F.count(loaded_date).alias("loaded_count"),
        F.count_if(outcome.isin(_PARSE_ERRORS)).alias("rejected_count"),
        F.count_if(outcome == "outside_window").alias("skipped_count"),
        F.min(loaded_date).alias("first_date"),
        F.max(loaded_date).alias("last_date"),
    )
