"""English vocabulary and parsing rules used to verify narrative statements."""

from __future__ import annotations

from typing import NamedTuple

from skyledger.narration.review import INVENTED_CONDITIONS, NULL_MENTIONS

# Maps each cue (a canonical token) to its words and phrases. The empty cue lists the stop words.
CUES = {
    "high": "high|highs|highest|max|maximum|peak|peaked|peaking|topped out|warmest|hottest|"
    "warmed to|daytime high|afternoon high",
    "low": "low|lows|lowest|min|minimum|bottomed out|coldest|coolest|dipped to|dipping to|"
    "overnight low|morning low",
    "mean": "mean|average|averaged|averaging",
    "temperature": "temperature|temperatures|thermometer|mercury",
    "ranged": "ranged|ranging|varied|moved between",
    "between": "between",
    "reached": "reached|reaching|hit|rose to|climbed to|fell to|dropped to|sank to",
    "stayed": "stayed|remained",
    "fell": "fell|fall|fallen",
    "precipitation": "precipitation|wet",
    "gauge": "gauge|rain gauge",
    "rain": "rain|rainfall|rained|rainy",
    "snow": "snow",
    "snowfall": "snowfall|snowed|fresh snow|new snow",
    "depth": "deep|depth",
    "cover": "snow cover|on the ground|lay",
    "wind": "wind|winds|breeze",
    "dry": "dry",
    "frost": "frost|frosty",
    "hot": "hot",
    "calm": "calm",
    "windy": "windy|breezy",
    "not": "no|not|nothing|never|without|didn't|wasn't|weren't",
    "free": "free",
    "and": "and",
    "then": "after|before",
    "": "<city>|a|an|the|this|that|it|its|there|is|was|were|did|had|saw|brought|at|for|from|in|"
    "into|of|to|but|while|with|day|day's|daily|today|over the day|during the day|in all|in total|"
    "fell from|rose from|station|report|summary|figures|reading|readings|filed|calls|shows|showed|"
    "recorded|measured|observed|reported|collected|came to|added up to|amounted to|stood at|"
    "total|totaled|totalled|speed|speeds|respectively",
}
# Comparators that turn the number immediately after them into a bound.
BELOW = "below|under|less than"
ABOVE = "above|over|more than"
# Regex replacements that normalize alternative phrasings to the known vocabulary.
PARAPHRASES = {
    "’": "'",
    rf"\b({BELOW}|{ABOVE}) (?:freezing|zero)\b": "$1 0.0 °C",
    rf"\b(?:dipped|fell|dropped) (?=(?:{BELOW}) )": "dipped to ",
    rf"\b(?:rose|climbed) (?=(?:{ABOVE}) )": "warmed to ",
}
# Regex replacements that normalize cue sequences, where # stands for a number.
REORDERINGS = {
    "^ and": "",
    "^ (high|low) and (high|low)(?: temperature)? # and #$": " $1 # $2 #",
    " ranged(?= (?:high|low) # (?:high|low) #$)": "",
}
# Word patterns for subjects that cannot be verified against the measures.
UNMEASURED_PATTERNS = {
    "unmeasured_condition": [
        *INVENTED_CONDITIONS,
        "sun|sky|skies|stormy|thunderstorms?|lightning|foggy|misty?|hail",
        "gusts?|gusty|gusted|gusting|humid|humidity|pressure|visibility",
    ],
    "absent_data": NULL_MENTIONS,
}


class Quantity(NamedTuple):
    """A rule that binds a number to `measure`.

    At least one of the number's cues must match `needed`; the others may also match `allowed`.
    """

    measure: str
    needed: str
    allowed: str


class Condition(NamedTuple):
    """A non-numeric claim, identified by matching its whole cue sequence against `cues`.

    `true_if` and `false_if` are SQL predicates for when the claim is clearly true or false.
    """

    cues: str
    true_if: str
    false_if: str


QUANTITIES = {
    "high": Quantity("tmax_c", "high", "temperature|reached|stayed"),
    "low": Quantity("tmin_c", "low", "temperature|reached|stayed"),
    "mean_temperature": Quantity("tavg_c", "mean", "temperature|reached|stayed"),
    "snow_depth": Quantity("snow_depth_mm", "depth|cover", "snow|reached|stayed"),
    "snowfall": Quantity("snowfall_mm", "snowfall|snow fell", "fell|reached|stayed"),
    "precipitation": Quantity(
        "precipitation_mm", "precipitation|rain|gauge|fell", "reached|stayed"
    ),
    "wind": Quantity("avg_wind_speed_ms", "wind", "mean"),
}
CONDITIONS = {
    "dry_day": Condition(
        "(gauge )?(stayed )?dry", "precipitation_mm = 0", "precipitation_mm > 0"
    ),
    "wet_day": Condition(
        "precipitation( fell)?|fell gauge",
        "precipitation_mm > 0",
        "precipitation_mm = 0",
    ),
    "rainy_day": Condition(
        "rain( fell)?",
        "precipitation_mm > 0 AND nvl(snowfall_mm, 0) = 0",
        "precipitation_mm = 0",
    ),
    "snowy_day": Condition(
        "snowfall( fell)?|snow fell", "snowfall_mm > 0", "snowfall_mm = 0"
    ),
    "snow": Condition(
        "snow", "snowfall_mm > 0", "snowfall_mm = 0 AND nvl(snow_depth_mm, 0) = 0"
    ),
    "snow_cover": Condition(
        "(snow )?cover( cover)?", "snow_depth_mm > 0", "snow_depth_mm = 0"
    ),
    "frost": Condition("frost", "tmin_c < 0", "tmin_c > 4"),
    "hot_day": Condition("hot", "tmax_c >= 30", "tmax_c < 18"),
    "calm_day": Condition(
        "(wind )?calm", "avg_wind_speed_ms < 1.5", "avg_wind_speed_ms > 5"
    ),
    "windy_day": Condition("windy", "avg_wind_speed_ms >= 7", "avg_wind_speed_ms < 2"),
}
