"""Verify each statement of a narrative, numeric or not, against its station-day's measures.

`review.fact_check` accepts a number that matches any measure with the same unit. Here the wording
determines the measure, which catches a swapped high and low, or "it stayed dry" on a wet day.

Each statement is tokenized into the cues defined in `wording`, with # for each number, and each
number is bound to a measure by its preceding cues. A verdict requires every word in the sentence
to be recognized and every number to be bound. Anything else is 'unverifiable', because a single
unknown word can reverse the meaning.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import DISPLAY_UNITS, tenths
from skyledger.functions.rules import first_matching_rule
from skyledger.functions.text import word_pattern
from skyledger.narration import wording
from skyledger.narration.claims import CLAIM_PATTERN, extract_claims
from skyledger.narration.review import beside_measures
from skyledger.operators.relational import computed_once
from skyledger.schemas import STATION_DAY

_NARRATIVE_KEY = [*STATION_DAY, "model_name", "generated_at"]
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s++"
# A statement ends at a semicolon, at a comma after a measurement, or before a conjunction, unless
# the conjunction pairs two subjects, as in "the high and low were".
_HIGH_LOW_CUE_PATTERN = f"{wording.CUES['high']}|{wording.CUES['low']}"
_STATEMENT_BREAK_PATTERN = (
    r"\s(?:(?<=;\s|°C,\s|mm,\s|m/s,\s)\s*+"
    rf"|(?=(?:and|but|after|before|while|with)\s++\p{{L}})(?<!\b(?i:{_HIGH_LOW_CUE_PATTERN})\s))"
)
_CUE_BY_PHRASE = {
    phrase: cue
    for cue, phrases in wording.CUES.items()
    for phrase in phrases.split("|")
}
_NUMBER_PATTERN = rf"(?i:(?:\b(?:{wording.BELOW}|{wording.ABOVE}) )?{CLAIM_PATTERN})"
_PHRASE_PATTERN = "|".join(re.escape(p) for p in _CUE_BY_PHRASE if not p.isalpha())
_TOKEN_PATTERN = (
    rf"{_NUMBER_PATTERN}|(?:{_PHRASE_PATTERN})(?!\p{{L}})|\p{{L}}++|[^\s,.;:!()-]"
)
_UNKNOWN = "unknown"


def verify_statements(narratives: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Return one row per statement of each narrative, with its `subject` and `verdict`.

    The verdict is 'supported', 'contradicted', 'unverifiable', or 'no_claim' for framing text.
    """
    exploded = _evaluate_statements(narratives, daily_weather).select(
        *_NARRATIVE_KEY, F.posexplode("statements")
    )
    return exploded.select(
        *_NARRATIVE_KEY, (F.col("pos") + 1).alias("statement_no"), "col.*"
    )


def summarize_verdicts(narratives: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Return one row per narrative, with statement counts by verdict and an overall `verdict`.

    `problem` is the first contradicted statement, or else the first unverifiable one.
    """

    def filter_by_verdict(verdict: str) -> Column:
        return F.filter("statements", lambda statement: statement["verdict"] == verdict)

    counted_verdicts = ("supported", "contradicted", "unverifiable")
    counts = {
        f"{name}_count": F.size(filter_by_verdict(name)) for name in counted_verdicts
    }
    verdict = first_matching_rule(
        {
            "no_station_day": F.col("has_day").isNull(),
            "contradicted": F.col("contradicted_count") > 0,
            "unverifiable": F.col("unverifiable_count") > 0,
            "supported": F.col("supported_count") > 0,
        },
        otherwise="no_claims",
    )
    problem = F.get(
        F.concat(filter_by_verdict("contradicted"), filter_by_verdict("unverifiable")),
        0,
    )["statement"]
    return (
        _evaluate_statements(narratives, daily_weather)
        .withColumns(counts)
        .select(
            *_NARRATIVE_KEY, *counts, verdict.alias("verdict"), problem.alias("problem")
        )
    )


def _evaluate_statements(narratives: DataFrame, daily_weather: DataFrame) -> DataFrame:
    # Mask the city so that "Dry Creek" or "St. Cloud" neither counts as a cue nor ends a statement.
    text = F.replace("narrative", "city", F.lit("<city>"))
    sentences = F.transform(F.split(text, _SENTENCE_BREAK_PATTERN), _parse_sentence)
    statements = F.flatten(F.transform(sentences, _assign_verdicts))
    # Evaluating a row costs far more than shuffling it, so rebalance the partitions first.
    rebalanced = beside_measures(narratives, daily_weather).hint("rebalance")
    return computed_once(rebalanced, statements=statements)


def _parse_sentence(sentence: Column) -> Column:
    """Parse a sentence into statements. Each step is a separate lambda so it runs only once."""
    statements = F.filter(
        F.split(sentence, _STATEMENT_BREAK_PATTERN), lambda s: s.rlike(r"[\p{L}\p{N}]")
    )
    for step in (_normalize_phrasing, _extract_cues, _bind_numbers, _interpret):
        statements = F.transform(statements, step)
    return statements


def _normalize_phrasing(text: Column) -> Column:
    normalized = text
    for pattern, replacement in wording.PARAPHRASES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.struct(text.alias("text"), normalized.alias("plain"))


def _extract_cues(statement: Column) -> Column:
    """Add `cues`, a string of space-prefixed cues, and `numbers`, each with its matched text."""
    normalized = statement["plain"]
    cue_lookup = F.str_to_map(
        F.lit(",".join(f"{phrase}:{cue}" for phrase, cue in _CUE_BY_PHRASE.items()))
    )
    cues = F.transform(
        F.regexp_extract_all(F.lower(normalized), F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.when(token.rlike(r"\d."), "#").otherwise(
            F.try_element_at(cue_lookup, token)
        ),
    )
    cues = F.array_join(F.array_prepend(F.array_remove(cues, ""), ""), " ", _UNKNOWN)
    for pattern, replacement in wording.REORDERINGS.items():
        cues = F.regexp_replace(cues, pattern, replacement)
    numbers = F.zip_with(
        extract_claims(normalized),
        F.regexp_extract_all(F.lower(normalized), F.lit(_NUMBER_PATTERN), 0),
        lambda claim, number_text: claim.withField("written", number_text),
    )
    return statement.withField("cues", cues).withField("numbers", numbers)


def _bind_numbers(statement: Column) -> Column:
    """Add `bound`: each number's `subject` and whether it `holds`, or null if undetermined.

    A single number uses all of the statement's cues. With several, each uses its preceding cues.
    """
    cues = statement["cues"]
    numbers = statement["numbers"]
    cues_per_number = F.when(
        F.size(numbers) == 1, F.array(F.replace(cues, F.lit(" #")))
    ).when(cues.endswith("#"), F.split(cues, " #"))

    def bind_number(number: Column, index: Column) -> Column:
        def refers_to(quantity: wording.Quantity) -> Column:
            required = quantity.needed
            allowed = f"{quantity.needed}|{quantity.allowed}|and|then"
            cues_match = F.get(cues_per_number, index).rlike(
                rf"^(?=.* (?:{required})\b)(?: (?:{allowed})\b)*+$"
            )
            return (number["unit"] == DISPLAY_UNITS[quantity.measure]) & cues_match

        return F.coalesce(
            *(
                F.when(
                    refers_to(quantity),
                    _meaning_struct(name, _matches_measure(number, quantity.measure)),
                )
                for name, quantity in wording.QUANTITIES.items()
            )
        )

    return statement.withField("bound", F.transform(numbers, bind_number))


def _interpret(statement: Column) -> Column:
    """Add `meaning`: the statement's `subject` and whether it `holds`, or null if undetermined."""
    cues = statement["cues"]
    bindings = statement["bound"]
    unmeasured = (
        F.when(
            statement["text"].rlike(word_pattern(*words)),
            _meaning_struct(name, F.lit(None)),
        )
        for name, words in wording.UNMEASURED_PATTERNS.items()
    )
    is_negated = cues.contains(" not") != cues.endswith(" free")
    conditions = (
        F.when(
            cues.rlike(f"^( not)?( stayed)? ({condition.cues})( free)?$"),
            _meaning_struct(
                name,
                _true_false_or_null(
                    F.expr(condition.true_if), F.expr(condition.false_if)
                )
                != is_negated,
            ),
        )
        for name, condition in wording.CONDITIONS.items()
    )
    quantities = F.when(
        (F.size(bindings) > 0) & F.forall(bindings, F.isnotnull),
        _meaning_struct(
            F.array_join(bindings["subject"], "+"),
            F.forall(bindings, lambda b: b["holds"]),
        ),
    )
    framing = F.when(cues == "", _meaning_struct("framing", F.lit(None)))
    meaning = F.coalesce(
        *unmeasured,
        _interpret_temperature_range(statement),
        quantities,
        *conditions,
        framing,
    )
    return statement.withField("meaning", meaning)


def _interpret_temperature_range(statement: Column) -> Column:
    """Interpret a statement that gives the day's temperature range, or bounds on that range."""
    cues = statement["cues"]
    numbers = F.sort_array(statement["numbers"])
    min_number = F.get(numbers, 0)
    max_number = F.try_element_at(numbers, F.lit(-1))
    low, high = tenths("tmin_c"), tenths("tmax_c")
    no_comparator = ~F.exists(
        numbers, lambda number: number["written"].rlike(r"^\p{L}")
    )

    def matches_cues(pattern: str) -> Column:
        return cues.rlike(f"^( temperature)? {pattern}$")

    rules = [
        (
            no_comparator & matches_cues("ranged( between)? #( and)? #"),
            _matches_measure(min_number, "tmin_c")
            & _matches_measure(max_number, "tmax_c"),
        ),
        (
            no_comparator & matches_cues("(stayed )?between # and #"),
            (min_number["tenths"] <= low) & (high <= max_number["tenths"]),
        ),
        (
            ~no_comparator & matches_cues("stayed #"),
            _matches_measure(min_number, "tmin_c")
            & _matches_measure(min_number, "tmax_c"),
        ),
    ]
    meanings = (
        F.when(applies, _meaning_struct("temperature_range", holds))
        for applies, holds in rules
    )
    all_celsius = F.forall(
        numbers, lambda number: number["unit"] == DISPLAY_UNITS["tmax_c"]
    )
    return F.when(all_celsius, F.coalesce(*meanings))


def _matches_measure(number: Column, measure: str) -> Column:
    """Check a number or bound against a measure.

    Return null if the measure is missing or the difference could be due to rounding.
    """
    number_text = number["written"]
    diff_tenths = tenths(measure) - number["tenths"]
    rules_out_rounding = number_text.contains(".") | (F.abs(diff_tenths) > 5)
    return (
        F.when(number_text.rlike(f"^(?:{wording.BELOW})"), diff_tenths < 0)
        .when(number_text.rlike(f"^(?:{wording.ABOVE})"), diff_tenths > 0)
        .otherwise(
            _true_false_or_null(
                F.abs(diff_tenths) < 0.5, diff_tenths.isNotNull() & rules_out_rounding
            )
        )
    )


def _true_false_or_null(true_if: Column, false_if: Column) -> Column:
    return F.when(true_if, True).when(false_if, False)


def _meaning_struct(subject: Column | str, holds: Column) -> Column:
    return F.struct(
        F.lit(subject).alias("subject"), holds.cast("boolean").alias("holds")
    )


def _assign_verdicts(sentence: Column) -> Column:
    has_unparsed_statement = F.exists(
        sentence, lambda s: s["meaning"].isNull() | s["cues"].contains(_UNKNOWN)
    )

    def with_verdict(statement: Column, is_ambiguous: Column) -> Column:
        subject = statement["meaning"]["subject"]
        holds = statement["meaning"]["holds"]
        verdict = first_matching_rule(
            {
                "no_claim": subject == "framing",
                "supported": ~is_ambiguous & holds,
                "contradicted": ~is_ambiguous & ~holds,
            },
            otherwise="unverifiable",
        )
        return F.struct(
            statement["text"].alias("statement"),
            F.coalesce(subject, F.lit(_UNKNOWN)).alias("subject"),
            verdict.alias("verdict"),
        )

    return F.zip_with(
        sentence, F.array_repeat(has_unparsed_statement, F.size(sentence)), with_verdict
    )
