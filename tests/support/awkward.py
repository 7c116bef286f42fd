"""Small versions of all input tables, with many ties, duplicates, hot keys and edge-case values.

All data is synthetic, and much of it is deliberately corrupted.
"""

import datetime
import itertools
import json
import random

from rentmill.schemas import RECORD
from rentmill.settings import DEFAULT_SITE
from tests.support import made_up
from tests.support.made_up import (
    BLOCKED_PAGE,
    EMPTY_PAGE,
    NOON,
    building,
    make_page,
    make_results_page,
    seconds,
    unit,
)

HOT_CITY = ("north", "harbour")
CITIES = [HOT_CITY, ("south", "harbour"), ("南", "a b/c%"), ("007", "")]

_HOT_DAYS = [-22, -21, -15, -8, -7, -2, -1, 0]
_GAPS = [0, 0.998, 0.9995, 1, 4.6, 4.598, -2, 300, 300.000001]
_PRICES = [
    "6.5万円",
    "７万円",
    "65,000円",
    "6.5001万円",
    "8万円",
    "-",
    "相談",
    "",
    "6.12345万円",
    "5円\n",
]
_AREAS = [
    "22m2",
    "25m2",
    "25.01m2",
    "２８m２",
    "28.01m2",
    "19m2",
    "0m2",
    "-",
    "25.123m2",
    "9999999m2",
]
_AGES = ["新築", "築5年", "築６年", "築10年以上", "築11年", "築年不詳"]
_NAMES = [
    *(
        "Aoba Heights",
        "ＡＯＢＡ　heights",
        "Aoba Hights",
        "Aoba Height 2",
        "Oba Heights!",
        "abc",
        "",
    ),
    *(
        "　",
        "𠮷田コーポ東",
        "吉田コーポ東",
        "x" * 27,
        "x" * 28 + "y",
        "y" + "x" * 29 + "y",
        "x" * 33,
    ),
]
_STATION_TEXTS = [
    *(
        f"{line}線/{stop}駅 歩{walk_minutes}分"
        for line in "東西"
        for stop in "甲乙丙丁"
        for walk_minutes in (3, 15, 16)
    ),
    *(
        "東線/甲駅 歩０分",
        "東線/戊駅 バス7分 (バス停)橋 歩1分",
        "東線/甲駅 車5分",
        "a/b/c 歩1分",
        "",
        None,
    ),
]


def make_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    locations = [
        *CITIES[:3],
        HOT_CITY,
        ("North", "harbour "),
        ("west", "idle"),
        ("west", "line\n"),
    ]
    staged_files = _make_staged_files(rng)
    return {
        "locations": [_make_location(city) for city in locations],
        "fetches": _make_fetches(rng),
        "raw_pages": _make_raw_pages(rng),
        "listings": _make_listings(rng),
        "staged_files": staged_files,
        "uploads": _make_uploads(rng, staged_files),
        "pages": [
            {
                "page_id": page_id,
                "url": rng.choice([None, "HTTP://例.example/?a#b"]),
                "html": html,
            }
            for page_id, html in enumerate(
                [None, *(_make_body(rng) for _ in range(20))]
            )
        ],
    }


def _make_location(city: tuple[str, str]) -> dict:
    return {"prefecture": city[0], "city": city[1]}


def _make_body(rng: random.Random) -> str:
    def make_random_unit() -> str:
        omitted_fields = rng.choice(
            [*[{}] * 8, {"floor": None}, {"madori": None, "deposit": None}]
        )
        rent = rng.choice(["6.5万円", " <b>7</b>万円&nbsp;", "", "&#x31;万円", None])
        href = rng.choice(
            [*(f"/rent/{link}/" for link in range(-9, 9)), "", "?a&amp;b ", None]
        )
        return unit(href, monthly_rent=rent, **omitted_fields)

    def make_random_building() -> str:
        return building(
            *(make_random_unit() for _ in range(rng.randrange(4))),
            name=rng.choice(["青葉ハイツ", '　"A&amp;B"\n\\ 🏠 棟', ""]),
            stations=rng.choice([["東線/北駅 歩5分"], [" "], ["a", "", "a"]]),
            without=rng.choice(
                [*[""] * 20, "name", "col1", "col2", "col3", "col3_divs"]
            ),
        )

    title = rng.choice(
        [*["Rentals"] * 6, None, "", f" {DEFAULT_SITE.block_titles[1]}\n"]
    )
    last_page = rng.choice([None, 4, 5, "１２", "...", "+3", 10**9])
    html = make_page(
        *(make_random_building() for _ in range(rng.randrange(5))),
        title=title,
        last=last_page,
    )
    malformed_bodies = [
        html.replace("</table></div>", "", 1),
        html[: html.rfind("<td>")],
        "",
        '{"a": 1}',
    ]
    return rng.choice(
        [*[html] * 10, *malformed_bodies, BLOCKED_PAGE, BLOCKED_PAGE, EMPTY_PAGE]
    )


def _make_fetches(rng: random.Random) -> list[dict]:
    response_sequences = [
        "B" * 25 + "EK",
        "E" * 19 + "K",
        "E" * 20 + "K",
        "B" * 140,
        "EB" * 10 + "BK",
        "KEB",
    ]
    bodies = {
        "B": BLOCKED_PAGE,
        "E": EMPTY_PAGE,
        "K": make_results_page(1, 2, 2, last=9),
    }
    probes = [[1, "...", 7, 9], [5], [], [0], [None], ["-2", 3], ["３"]]
    run_starts = {
        "morning": NOON,
        "rerun": NOON,
        "night": NOON + seconds(12 * 3600 - 30),
    }
    probe_cycle, rows = itertools.cycle(probes), []
    for run_id, started_at in run_starts.items():
        seq = 0
        for city in CITIES:
            page_counts = next(probe_cycle)
            requests = [
                (1, True, None if last_page is None else make_page(last=last_page))
                for last_page in page_counts
            ]
            if (run_id, city) == ("morning", HOT_CITY):
                for page_number, responses in enumerate(response_sequences, 1):
                    requests += [
                        (page_number, False, bodies[outcome]) for outcome in responses
                    ]
            for page_number in sorted(rng.choices(range(0, 9), k=12)):
                requests.append(
                    (page_number, False, rng.choice([*[_make_body(rng)] * 7, None]))
                )
            fetched_at = started_at
            for page_number, is_probe, html in requests:
                seq += rng.choice([1, 1, 1, 9])
                fetched_at += seconds(rng.choice(_GAPS))
                status = rng.choice([200, 200, 399, 400, 599, 600, None])
                run_fields = {
                    "run_id": run_id,
                    "run_started_at": started_at,
                    **_make_location(city),
                }
                fetch_fields = {
                    "is_probe": is_probe,
                    "fetched_at": fetched_at,
                    "status": status,
                }
                rows.append(
                    made_up.make_fetch(
                        seq, html, page_number, **run_fields, **fetch_fields
                    )
                )
    rows += [
        made_up.make_fetch(9_000, make_results_page(tied_id), 7, run_id=tied_id)
        for tied_id in ("tie a", "tie b")
    ]
    rows += rng.choices(rows, k=40) + [rows[-1]] * 60
    rng.shuffle(rows)
    return rows


def _make_raw_pages(rng: random.Random) -> list[dict]:
    # The second and third timestamps hit the DST gap and overlap in America/Los_Angeles.
    timestamps = [
        NOON,
        datetime.datetime(2025, 3, 9, 2, 30, 5, 999_999),
        datetime.datetime(2025, 11, 2, 9, 30),
    ]
    rows = [
        made_up.make_raw_page(
            page_number,
            _make_body(rng),
            fetched_at=rng.choice(timestamps),
            **_make_location(city),
        )
        for city in CITIES
        for page_number in (*range(1, 7), *range(20, 26), 1_234_567)
    ]
    late_page = made_up.make_raw_page(
        7, make_results_page(5), fetched_at=NOON + seconds(90_000)
    )
    return [
        *rows,
        late_page,
        made_up.make_raw_page(30, make_results_page(1, 1)),
        made_up.make_raw_page(31, make_results_page(1)),
    ]


def _make_listings(rng: random.Random) -> list[dict]:
    rows = [
        made_up.make_listing(1, listing_page=page_number)
        for page_number in (30, 30, 31, 31, 0, -4)
    ]
    for city, link in itertools.product(CITIES, range(260)):
        if city != HOT_CITY and link > 15:
            continue
        is_typical = link % 3 > 0
        listing = {
            **_make_location(city),
            "property_name": rng.choice(_NAMES),
            "location": rng.choice(
                ["港市青葉1-2", "港市 青葉１－２", "港市若葉3", "12-3", ""]
            ),
            "stations": (
                rng.sample(_STATION_TEXTS, rng.randrange(4))
                if link % 5
                else _make_adjacent_stations(link // 5)
            ),
            "monthly_rent": (
                f"{rng.randrange(50, 70) / 10}万円"
                if is_typical
                else rng.choice(_PRICES)
            ),
            "menseki": rng.choice(_AREAS[:6] if is_typical else _AREAS),
            "madori": rng.choice(["1K", "1K", "1K", "１k", ""]),
            "apartment_floor": rng.choice(["2階", "2階", "２階", "B1階", "1-2階", ""]),
            "building_age": rng.choice(_AGES),
            "building_type": rng.choice(["5階建", "地下1地上５階建", "平屋", "-"]),
        }
        if link % 8 == 0:
            listing |= {
                "property_name": rng.choice(_NAMES[:2]),
                "location": "港市若葉3",
            }
            listing |= {"madori": "1K", "menseki": "25m2", "apartment_floor": "2階"}
        if link % 50 == 1:
            listing["monthly_rent"] = rng.choice(["0.6万円", "60万円"])
        if link % 20 == 19:
            listing["url"] = DEFAULT_SITE.origin + "#"
        days = _HOT_DAYS if city == HOT_CITY else [-8, -2, 1 - CITIES.index(city)]
        start = rng.randrange(len(days))
        for offset in days[start : rng.choice([start + 1, len(days), len(days)])]:
            if rng.random() < 0.15:
                field, values = rng.choice(
                    [("monthly_rent", _PRICES), ("property_name", _NAMES)]
                )
                listing = {**listing, field: rng.choice(values)}
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                observation = {
                    **listing,
                    "listing_page": rng.choice([2, 3, 7, 1_234_567]),
                }
                rows.append(
                    made_up.make_listing(
                        link, offset, **observation | _random_field_errors(rng)
                    )
                )
    return rows + [rows[40]] * 300


def _make_adjacent_stations(index: int) -> list[str]:
    """Return two adjacent stations on a line that starts at one of the most frequent stations."""
    stops = ["甲", *"いろはにほへと"]
    return [f"支線/{stop}駅 歩{index}分" for stop in stops[index % 7 : index % 7 + 2]]


def _random_field_errors(rng: random.Random) -> dict:
    field_errors = [
        {"schema_version": 1, "crawl_ts": "2025-03-09T02:30:00Z"},
        {"crawl_ts": "2025-02-30T00:00:00+00:00Z"},
        {"crawl_ts": "2025-03-08 12:00:00+00:00Z"},
        {"stations": [None]},
        {"stations": []},
        {"deposit": rng.choice(_PRICES)},
        {"url_key": "0" * 40},
    ]
    return rng.choice(field_errors) if rng.random() < 0.15 else {}


def _make_staged_files(rng: random.Random) -> list[dict]:
    record = {
        name: made_up.make_listing(1, property_name="a b\n🏠")[name]
        for name in RECORD.names
    }
    valid_json = json.dumps(record, ensure_ascii=False)
    overrides = [
        *({"listing_page": value} for value in (2**31, -(2**31), 1.0, "1", True, None)),
        *(
            {"stations": value}
            for value in ([], [None], ["a", None], [1], "a", [["a"]])
        ),
        *({"madori": value} for value in (1, {}, [], None, " ")),
        {"extra": {"nested": [1]}},
    ]
    lines = [
        *(json.dumps(record | override) for override in overrides),
        *(
            valid_json,
            valid_json,
            json.dumps(dict(reversed(record.items()))),
            f" {valid_json}\r",
            "",
            " 　",
        ),
        *(
            valid_json[:-9],
            valid_json + valid_json,
            valid_json + " x",
            valid_json + "}",
            valid_json + ',"seal":0',
            f"[{valid_json}]",
            "null",
        ),
        *("{}", "7", f"{valid_json},{valid_json}", f"{valid_json}]"),
        *(
            valid_json.replace('"source"', "'source'"),
            valid_json.replace('"url":', '"URL":'),
        ),
    ]
    make_key = made_up.file_key
    bodies = {
        make_key("jsonl", 99): "\n".join(lines),
        make_key("jsonl", 1_234_567): valid_json + "\n",
    }
    for city, page_number, kind in itertools.product(
        CITIES, range(1, 9), ("jsonl", "html")
    ):
        body = (
            _make_body(rng) + "\r\n"
            if kind == "html"
            else "\n".join(rng.sample(lines, 4)) + "\n"
        )
        if rng.random() < 0.85:
            path = make_key(kind, page_number, **_make_location(city))
            bodies[path] = rng.choice([body, body, body[:-1], "", None])
    invalid_keys = [
        make_key("html", 0),
        make_key("html", 10**9),
        make_key("html", 1, "2025-02-30"),
        "notes.txt",
    ]
    invalid_keys += [make_key("html", 1) + suffix for suffix in (".tmp", "\n")] + [
        "x/" + make_key("jsonl", 1)
    ]
    invalid_keys += [
        make_key("jsonl", 1).replace("000001", "0000001"),
        make_key("jsonl", 1, "2025-3-8"),
    ]
    bodies |= {key: rng.choice([valid_json, None]) for key in invalid_keys}
    bodies[make_key("html", 1, city="港 *[1]")] = "<p>"
    timestamps = [NOON + seconds(12 * 3600 + offset) for offset in (-600, -5, 9)]
    return [
        {"object_key": path, "modified_at": rng.choice(timestamps), "body": body}
        for path, body in bodies.items()
    ]


def _make_uploads(rng: random.Random, staged_files: list[dict]) -> list[dict]:
    targets = (
        rng.choices(staged_files, k=90)
        + [staged_files[0]] * 90
        + [{**staged_files[0], "object_key": "gone"}]
    )
    rows = [
        {
            "upload_id": upload_id,
            "object_key": file["object_key"],
            "finished_at": file["modified_at"]
            + seconds(rng.choice([-1, 0, 30, 600, 600.000001])),
            "succeeded": rng.random() < 0.4,
            "error_text": rng.choice([None, "timeout", "refused"]),
        }
        for upload_id, file in enumerate(targets)
    ]
    return rows + rng.choices(rows, k=30)
