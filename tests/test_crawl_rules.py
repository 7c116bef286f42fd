"""Tests for extraction, retry and planning rules on small synthetic inputs with hand-computed results."""

import datetime

import pytest

from rentmill import RetryPolicy, Site
from rentmill.plans import crawl, extract
from tests.support.made_up import (
    BLOCKED_PAGE,
    DAY,
    EMPTY_PAGE,
    NOON,
    make_raw_page,
    building,
    day,
    make_fetch,
    make_listing,
    make_page,
    make_results_page,
    seconds,
    unit,
)
from tests.support.tables import assert_same_rows, collect_rows

BODIES = {"B": BLOCKED_PAGE, "E": EMPTY_PAGE, "K": make_results_page(1)}


def test_extracts_listing_record_from_unit(spark, make):
    unit_row = unit(
        "/rent/1/?a&amp;b", "\n 2階", monthly_rent="<b>6.5</b>万円", gratuity=""
    )
    html = make_page(building(unit_row, name=" A&amp;B　", stations=["甲", " ", "甲"]))
    fetched_at = datetime.datetime(2025, 1, 2, 3, 4, 5, 999_999)
    data = make(raw_pages=[make_raw_page(1, html, fetched_at=fetched_at)])
    expected = make_listing(
        1,
        crawl_ts="2025-01-02T03:04:05+00:00Z",
        property_name="A&B",
        stations=["甲", "甲"],
        gratuity="",
        url="https://listings.example/rent/1/?a&b",
        building_pos=0,
        unit_pos=0,
    )
    assert_same_rows(extract.listing_records(spark, data.path), [expected])


def test_skips_invalid_units_and_truncates_page_at_invalid_building(spark, make):
    valid_building = building(unit())
    pages = [
        make_page(
            building(
                unit(), unit(deposit=None), unit(href=None), unit(floor=None), unit()
            )
        ),
        make_page(valid_building, building(without="col3_divs"), valid_building),
        make_page(building(), valid_building),
        make_page(valid_building, title=f" {Site().block_titles[1]} "),
        make_page(valid_building, title=Site().block_titles[0] + "!"),
        make_page(valid_building, title=None),
    ]
    data = make(
        raw_pages=[
            make_raw_page(page_number, html)
            for page_number, html in enumerate(pages, 1)
        ]
    )
    positions_df = extract.listing_records(spark, data.path)[
        "listing_page", "building_pos", "unit_pos"
    ]
    expected = [(1, 0, 0), (1, 0, 4), (2, 0, 0), (3, 1, 0), (5, 0, 0), (6, 0, 0)]
    assert sorted(positions_df.collect()) == expected


def test_extraction_filters_by_date_and_city_with_custom_site(spark, make):
    partitions = [{}, {"crawl_date": day(1)}, {"prefecture": "south"}, {"city": "hill"}]
    data = make(
        raw_pages=[
            make_raw_page(1, make_results_page(7), **partition)
            for partition in partitions
        ]
    )
    site = Site(source="other", origin="https://other.example")
    filters = {"dates": [str(DAY)], "cities": [("north", "harbour"), ("south", "hill")]}
    records_df = extract.listing_records(spark, data.path, site=site, **filters)
    assert records_df["source", "url"].collect() == [
        ("other", "https://other.example/rent/7/")
    ]


def run_retry_scenarios(spark, make, scenarios, **options) -> dict[str, tuple]:
    responses = [
        (page_number, code)
        for page_number, scenario in enumerate(scenarios)
        for code in scenario
    ]
    fetches = [
        make_fetch(seq, BODIES[code], page_number)
        for seq, (page_number, code) in enumerate(responses)
    ]
    rows = crawl.page_outcome(spark, make(fetches=fetches).path, **options).collect()
    return {
        scenarios[row.listing_page]: (
            row.outcome,
            row.attempts,
            round(row.backoff_seconds, 3),
        )
        for row in rows
    }


def test_abandons_page_only_on_empty_response_at_or_after_max_attempts(spark, make):
    expected = {
        "K": ("accepted", 1, 0),
        "KE": ("accepted", 1, 0),
        "EK": ("accepted", 2, 3.6),
        "BBK": ("accepted", 3, 7.92),
        "E" * 19: ("pending", 19, 557.064),
        "E" * 20 + "K": ("abandoned", 20, 557.064),
        "E" * 19 + "K": ("accepted", 20, 557.064),
        "B" * 25: ("pending", 25, 1699.132),
        "B" * 25 + "E": ("abandoned", 26, 1699.132),
        "B" * 25 + "K": ("accepted", 26, 1699.132),
    }
    assert run_retry_scenarios(spark, make, list(expected)) == expected


def test_max_attempts_and_backoff_are_configurable(spark, make):
    site = Site(retry=RetryPolicy(max_attempts=2, base_delay=1, multiplier=10))
    expected = {"EEK": ("abandoned", 2, 10), "BB": ("pending", 2, 110)}
    assert run_retry_scenarios(spark, make, list(expected), site=site) == expected


def test_retry_after_is_null_on_timestamp_overflow(spark, make):
    fetches = [
        make_fetch(0, EMPTY_PAGE),
        *(make_fetch(seq, BLOCKED_PAGE, 2) for seq in range(1, 4_200)),
    ]
    rows = collect_rows(
        crawl.page_outcome(spark, make(fetches=fetches).path).orderBy("listing_page")
    )
    assert [row["retry_after"] for row in rows] == [NOON + seconds(3.6), None]


def test_frontier_uses_first_probe_with_page_count_other_than_one(spark, make):
    probes = [
        make_fetch(seq, make_page(last=n), is_probe=True)
        for seq, n in enumerate([1, "...", "３", 9])
    ]
    data = make(fetches=probes, locations=[probes[0]])
    site = Site(
        origin="http://x.example", page_url="{origin}/{city}%2F{prefecture}/{page}"
    )
    urls_df = crawl.page_frontier(spark, data.path, site=site).select("page_url")
    assert sorted(urls_df.collect()) == [
        (f"http://x.example/harbour%2Fnorth/{n}",) for n in (1, 2, 3)
    ]
    with pytest.raises(ValueError, match="ward"):
        crawl.location_seed(spark, data.path, site=Site(page_url="{ward}"))


def test_frontier_fully_expands_large_page_count(spark, make):
    probe = make_fetch(1, make_page(last=300_001), is_probe=True)
    frontier_df = crawl.page_frontier(
        spark, make(fetches=[probe], locations=[probe]).path
    )
    summary_df = frontier_df.selectExpr(
        "count(*)", "count(DISTINCT listing_page)", "max(listing_page)"
    )
    assert summary_df.first() == (300_001,) * 3
    assert len(frontier_df.inputFiles()) > 1
