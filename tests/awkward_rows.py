"""Edge-case rows for every rule. All data is synthetic and intentionally malformed."""

from __future__ import annotations

from datetime import date, datetime

from tests.builders import (
    day,
    make_inventory_line,
    make_observation,
    make_reply_text,
    make_station_line,
)

MAIN = "ZY000000001"
TWICE = "ZY000000002"
SOUTH = "ZY000000003"
FLAT = "ZY000000004"
CLUSTERED_STATION_IDS = [f"ZX{number:09d}" for number in range(14)]
EDGE_CASE_IDS = ["", "../up", "_hidden", "a:b+c%41 [1]", "ÅÖ 😀"]
QUOTED_CITY = 'Ville "du" \\ Nord 😀'
GENERATED_AT = datetime(2024, 3, 10, 2, 30)

_STATIONS = [
    make_station_line(MAIN, "10.0", "179.999", "😀 NAME WITH AN EMOJI\t"),
    make_station_line(TWICE, "10.0", "-179.999", "SECOND NAME", "B"),
    make_station_line(TWICE, "10.0", "-179.999", "FIRST NAME"),
    make_station_line(TWICE, "95.0", "0.0", "FIRST NAME"),
    make_station_line(SOUTH, "-0.5", "-0.5"),
    make_station_line(FLAT, "10.001", "180"),
    *(
        make_station_line(station, "10.01", "-180.0")
        for station in CLUSTERED_STATION_IDS
    ),
    make_station_line("ZP000000001", "90.0", "10.0"),
    make_station_line("ZP000000002", "90", "-170.0"),
    make_station_line("ZP000000003", "89.99", "100.0"),
    make_station_line("ZN000000001", "NaN", "1.5d"),
    make_station_line("ZN000000002", "+.5", "5."),
    make_station_line("", "1.0", "1.0", ""),
    "\t",
]
_REPORTING_STATION_IDS = [MAIN, TWICE, SOUTH, FLAT, *CLUSTERED_STATION_IDS, ""]
_INVENTORY = [
    *(
        make_inventory_line(s, e)
        for s in _REPORTING_STATION_IDS
        for e in ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
    ),
    make_inventory_line(MAIN, "TMAX", "1500", "2000"),
    make_inventory_line(MAIN, "TAVG", "2025", "2024"),
    make_inventory_line(MAIN, "AWND", "1.5", "2030"),
    make_inventory_line(MAIN, "WSFG", "2024", "2024"),
    make_inventory_line(MAIN, "ODD"),
    make_inventory_line(MAIN, ""),
    make_inventory_line(SOUTH, "TOBS", "1990", "2020"),
    make_inventory_line(SOUTH, "TOBS", "1991", "1992"),
    make_inventory_line(SOUTH, "TOBS", "2010", "2011"),
    make_inventory_line(SOUTH, "TOBS", "2021", "2021"),
]
_CONFIGURED_STATIONS = [
    (QUOTED_CITY, MAIN),
    (None, TWICE),
    ("Zeta", TWICE),
    ("Émile", TWICE),
    (None, SOUTH),
    *(("Zeta", station) for station in [FLAT, *CLUSTERED_STATION_IDS, *EDGE_CASE_IDS]),
    *(("Pole", f"ZP00000000{number}") for number in (1, 2, 3)),
    (None, None),
]
_READINGS = [
    *(
        make_observation(
            station, day(offset), element, (offset * 7 + index * 13) % 90 + base
        )
        for index, station in enumerate(
            [MAIN, TWICE, SOUTH, *CLUSTERED_STATION_IDS, " "]
        )
        for offset in range(70)
        for element, base in (("TMAX", 240), ("TMIN", -200), ("PRCP", 130))
        if (offset + index) % 23 > index % 6
    ),
    *(make_observation(FLAT, day(offset), "TMAX", 174) for offset in range(70)),
    # A jump of exactly 15 degrees that floating-point arithmetic would miss.
    *(
        make_observation(MAIN, day(100 + n), "TMAX", value)
        for n, value in enumerate([12, 162, 12])
    ),
    make_observation(MAIN, day(110), "TMAX", None),
    make_observation(MAIN, day(111), "ODD", 5),
    make_observation(MAIN, day(112), "NONE", 5),
    make_observation(MAIN, day(113), "TAVG", 5),
    make_observation(MAIN, day(114), "TMAX", 5, qflag="\t"),
    make_observation(MAIN, day(115), " ", 5),
    make_observation(MAIN, day(116), "TMAX", -(2**31)),
    make_observation(MAIN, day(117), "TMAX", 2**31),
    make_observation(MAIN, day(118), "TMAX", 600),
    make_observation(MAIN, day(118), "TMIN", -800),
    make_observation(MAIN, day(400), "WSFG", 5),
    make_observation(f"\t{MAIN}", day(119), "TMAX", 5),
    make_observation(MAIN, date(1582, 10, 10), "TMAX", 5, received_at=GENERATED_AT),
    make_observation(MAIN, date(2023, 12, 31), "TMAX", 5),
    make_observation(MAIN, date(2025, 12, 31), "TMAX", 5),
    *(
        make_observation(SOUTH, day(180 + n), "SNOW", value)
        for n, value in enumerate([3, -1, 0, 7])
    ),
    make_observation(SOUTH, day(182), "SNWD", 10),
    make_observation(SOUTH, day(30), "SNOW", 4, received_at=datetime(2024, 6, 1)),
    make_observation(MAIN, day(5), "TMAX", 500, received_at=GENERATED_AT),
    make_observation(
        MAIN, day(6), "TMAX", 500, received_at=datetime(2024, 3, 10, 2, 30, 0, 1)
    ),
]
_MAIN_STATION_LINES = [
    f"{MAIN},20240102,TMAX, +007 ,,,C,0700,extra",
    f" {MAIN},20240103,TMAX ,1,, ,C,",
    f"{MAIN},20240103,TMAX,2,,,C,",
    f"{MAIN},20240428,TMAX,1,,X,C,",
    f"{MAIN},20240428,TMIN,1,,X,C,",
    f"{MAIN},20240701,TMAX,-9223372036854775808,,,,",
    f"{MAIN},20240702,TMAX,9223372036854775808,,,,",
    f"{MAIN},20240703,TMAX,٥,,,,",
    f"{MAIN},20240704,TMAX,\t5,,,,",
    f'"{MAIN},20240705,TMAX,5,",,,',
    f"{MAIN},20240230,TMAX,5,,,,",
    f"{MAIN}, 20240706,TMAX,5,,,,",
    f"{MAIN},00000101,TMAX,5,,,,",
    f"{MAIN},20230101,TMAX,oops",
    f"{SOUTH},20240110,TMAX,1,,,,",
    ",20240707,,5,,,,",
    ",,,,,,,",
    " \t ",
]
_NARRATIVE_TEXTS = [
    "It reached 27.5 °C. It was 27.55°C, 27.45 °C, 27.549°C and −16.5°C!",
    "Version 1.2.3 mm of 5 mmHg at --16.5°C, 3  mm and 2 M/S.",
    "Rain data is NOT\n  available. Foggy? Brainstorm.",
    "A storm2 passed. nanñ is no word. Four. Five",
    "9" * 400 + " mm",
    "",
]
_KEY = (QUOTED_CITY, MAIN, day(40))
_OTHER_KEY = ("Zeta", FLAT, day(41))
_REPLY_ITEM = (QUOTED_CITY, MAIN, "2024-02-10", "First.")
_REPLIES = [
    make_reply_text(_REPLY_ITEM) + " Hope this helps!",
    make_reply_text(_REPLY_ITEM) * 2,
    f"\n {make_reply_text(_REPLY_ITEM, (*_REPLY_ITEM[:3], 'Second.'))}\t",
    make_reply_text((*_REPLY_ITEM[:3], "Later call.")),
    make_reply_text(),
    make_reply_text(
        ("Zeta", FLAT, "2024-2-11", "x"), ("Zeta", FLAT, "2024-02-30", "x")
    ),
    make_reply_text(
        ("zeta", FLAT, "2024-02-11", "x"), ("zeta", FLAT, "2024-02-11", "x")
    ),
    make_reply_text(("Zeta", FLAT, "2024-02-11", {"text": "nested"})),
    '{"narratives": [null]}',
    '{"narratives": ""}',
    "null",
    None,
]

EDGE_CASE_ROWS = {
    "station_lines": _STATIONS,
    "inventory_lines": _INVENTORY,
    "country_lines": ["ZY Second, Name [of] Ünion\t", "ZY First", "Z", ""],
    "configured_stations": _CONFIGURED_STATIONS,
    "raw_observations": _READINGS,
    "observation_lines": [
        *(
            (f"{MAIN}.csv.gz", line_no, line)
            for line_no, line in enumerate(_MAIN_STATION_LINES, 1)
        ),
        *(
            (f"{s}.csv.gz", 1, f"{FLAT},20240105,TMAX,{len(s)},,,,")
            for s in EDGE_CASE_IDS
        ),
        (f"{TWICE}.csv.gz", 1, ""),
    ],
    "weather_narratives": [
        *(
            (QUOTED_CITY, MAIN, day(5), text, "edge", GENERATED_AT)
            for text in _NARRATIVE_TEXTS
        ),
        ("Wrong", MAIN, day(6), "Mild.", "edge", GENERATED_AT),
        ("Zeta", TWICE, day(30), "One.", "edge", GENERATED_AT),
        ("Zeta", TWICE, day(30), "One.", "edge", GENERATED_AT),
        ("B", SOUTH, day(30), "Newer.", "edge", GENERATED_AT),
        ("A", SOUTH, day(30), "Older.", "edge", datetime(2024, 2, 1)),
        ("Zeta", FLAT, day(60), "Before any reading.", "edge", datetime(2023, 1, 1)),
        ("Zeta", FLAT, date(1, 1, 1), "Invented.", "edge", GENERATED_AT),
    ],
    "model_replies": [
        *(
            (call_id, "edge", GENERATED_AT, [_KEY, _OTHER_KEY, _OTHER_KEY], reply, None)
            for call_id, reply in enumerate(_REPLIES)
        ),
        (-1, "edge", GENERATED_AT, [], make_reply_text(_REPLY_ITEM), None),
        (
            -2,
            "edge",
            GENERATED_AT,
            [(None, MAIN, day(42)), ("Zeta", None, None), None],
            "{}",
            None,
        ),
    ],
}
