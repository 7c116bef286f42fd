"""Expected results of the HTML and JSON jobs, computed by plain Python reference implementations."""

import datetime
import itertools
import json
import re
from collections import Counter, defaultdict
from functools import cache

from rentmill.jobs import with_shared_sql_definitions
from rentmill.schemas import (
    CITY_KEY,
    CONTENT_COLUMNS,
    FETCH_KEY,
    LISTINGS,
    PAGE_KEY,
    RECORD,
    RUN_KEY,
    SNAPSHOT_KEY,
)
from tests.support.made_up import file_key, seconds, sha1
from tests.support.naive_markup import SPANS, find_defect, read

ORIGIN = "https://listings.example"
BUILDING_KEY = [*PAGE_KEY, "building_pos"]
UNIT_KEY = [*BUILDING_KEY, "unit_pos"]
RUN_PAGE_KEY = [*RUN_KEY, "listing_page"]
BUILDING_ATTRIBUTES = [
    "property_name",
    "location",
    "stations",
    "building_age",
    "building_type",
]
POSITIONED_LISTING_COLUMNS = [*LISTINGS.names, "building_pos", "unit_pos"]

EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = lambda data: list(function(data))
    return EXPECTED[function.__name__]


def select_columns(row: dict, column_names, **extra_columns) -> dict:
    return {name: row[name] for name in column_names} | extra_columns


def get_key(row: dict, key_columns) -> tuple:
    return tuple(row[name] for name in key_columns)


def group_by(rows, key_columns) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, key_columns)].append(row)
    return dict(groups)


def total(rows, name: str) -> int:
    return sum(row[name] for row in rows)


def filter_by_label(rows, *labels) -> list[dict]:
    return [row for row in rows if row.get("label") in labels]


def newest(rows) -> dict:
    return max(
        rows, key=lambda row: get_key(row, ["fetched_at", "fetch_seq", "run_id"])
    )


def get_fetch_times(rows) -> list[datetime.datetime]:
    return [row["fetched_at"] for row in rows]


def build_page_url(row: dict, page_number: int) -> str:
    return (
        f"{ORIGIN}/rent/{row['prefecture']}/sa_{row['city']}/?page={page_number}&pc=50"
    )


def checksums(html: str) -> dict:
    return {"html_bytes": len(html.encode()), "html_sha1": sha1(html)}


def extract_units(page: dict) -> list[dict]:
    timestamp = {"crawl_ts": f"{page['fetched_at']:%Y-%m-%dT%H:%M:%S}+00:00Z"}
    rows = [
        select_columns(page, PAGE_KEY) | timestamp | row
        for row in read(page["html"]).units
    ]
    return [
        row | {"url": None if row["href"] is None else ORIGIN + row["href"]}
        for row in rows
    ]


def extract_records(page: dict) -> list[dict]:
    metadata = {"schema_version": 2, "source": "example"}
    complete_units = (row for row in extract_units(page) if not row["missing"])
    return [
        select_columns(
            row | metadata | {"url_key": sha1(row["url"])}, POSITIONED_LISTING_COLUMNS
        )
        for row in complete_units
    ]


@cache
def log(data) -> list[dict]:
    """Return the deduplicated, sorted fetch log, labelled by replaying the crawler's retry logic."""
    rows = []
    attempt_counts = Counter()
    finished_pages = set()
    for _, (fetch, *_) in sorted(group_by(data["fetches"], FETCH_KEY).items()):
        page = read(fetch["html"])
        row = fetch | {
            "crawl_date": fetch["run_started_at"].date(),
            "answered": fetch["html"] is not None,
            "http_error": fetch["status"] in range(400, 600),
            "title": page.title,
            "blocked": page.blocked,
            "page_count": page.count,
            "records": len(page.records),
        }
        rows.append(row)
        if row["is_probe"] or not row["answered"]:
            continue
        key = get_key(row, RUN_PAGE_KEY)
        attempt_counts[key] += 1
        label_conditions = {
            "ignored": key in finished_pages,
            "retry_blocked": page.blocked,
            "accepted": page.records,
            "abandoned": attempt_counts[key] >= 20,
            "retry_empty": True,
        }
        label = first_true(label_conditions)
        wait_seconds = (
            3 * 1.2 ** attempt_counts[key] if label.startswith("retry") else None
        )
        row |= {
            "attempt": attempt_counts[key],
            "label": label,
            "wait_seconds": wait_seconds,
        }
        if wait_seconds is None:
            finished_pages.add(key)
    return rows


def first_true(conditions: dict) -> str:
    return next(name for name, condition in conditions.items() if condition)


def attempts(data) -> list[dict]:
    return [row for row in log(data) if "attempt" in row]


def outcome_of(rows) -> str:
    return next(
        (name for name in ("accepted", "abandoned") if filter_by_label(rows, name)),
        "pending",
    )


def get_latest_accepted_attempts(rows) -> dict[tuple, dict]:
    accepted_by_page = group_by(filter_by_label(rows, "accepted"), PAGE_KEY)
    return {key: newest(group) for key, group in accepted_by_page.items()}


def plans(data) -> dict[tuple, dict]:
    return {get_key(plan, RUN_KEY): plan for plan in resolve_page_count(data)}


def archive_units(data) -> list[dict]:
    return [row for page in data["raw_pages"] for row in extract_units(page)]


@cache
def priced_adverts(data) -> list[dict]:
    """Return each advert's latest row if priced, with its numeric fields and nearest ``station``."""

    def find_nearest_station(row: dict) -> str | None:
        shortest_walks = (
            route
            for route in row["ways"]
            if route["bus"] is None and route["foot"] == row["walk"]
        )
        return next((route["station"] for route in shortest_walks), None)

    rows = data.sql(with_shared_sql_definitions("FROM latest WHERE priced"))
    return [
        row | {"area": float(row["area"]), "station": find_nearest_station(row)}
        for row in rows
    ]


def select_staged_files(data, kind: str):
    """Yield staged files of the given kind, with the page key parsed from the object key."""
    pattern = r".*?crawl_date=(.*)/prefecture=([^/]+)/city=([^/]+)/\D*(\d+).*"
    for file in data["staged_files"]:
        try:
            day, prefecture, city, page_number = re.fullmatch(
                pattern, file["object_key"]
            ).groups()
            key_values = [
                datetime.date.fromisoformat(day),
                prefecture,
                city,
                int(page_number),
            ]
        except (AttributeError, ValueError):
            continue
        page_key = dict(zip(PAGE_KEY, key_values))
        if (
            0 < int(page_number) < 10**9
            and file_key(kind, **page_key) == file["object_key"]
        ):
            yield file | page_key


@expected
def listing_records(data):
    return [record for page in data["raw_pages"] for record in extract_records(page)]


@expected
def building_rows(data):
    for page in data["raw_pages"]:
        for building in read(page["html"]).kept:
            complete_count = sum(None not in row.values() for row in building["units"])
            counts = {"units": len(building["units"]), "complete_units": complete_count}
            yield select_columns(
                page | building, BUILDING_KEY + BUILDING_ATTRIBUTES, **counts
            )


@expected
def rejected_units(data):
    for row in archive_units(data):
        if missing := row["missing"]:
            yield select_columns(
                row,
                [*UNIT_KEY, "property_name", "url"],
                reason=missing[0],
                missing=missing,
            )


@expected
def page_prefix_cut(data):
    for row in data["raw_pages"]:
        page = read(row["html"])
        dropped_buildings = page.buildings[len(page.kept) :]
        if not page.blocked:
            yield select_columns(
                row,
                PAGE_KEY,
                buildings=len(page.buildings),
                units=sum(len(building["units"]) for building in page.buildings),
                cut_pos=len(page.kept) if dropped_buildings else None,
                cut_reason=(
                    find_defect(dropped_buildings[0]) if dropped_buildings else None
                ),
                records=len(page.records),
                rejected_units=len(page.units) - len(page.records),
                cut_units=sum(len(building["units"]) for building in dropped_buildings),
            )


@expected
def foreign_page_screen(data):
    for row in data["pages"]:
        page = read(row["html"])
        yield {
            "page_id": row["page_id"],
            "url_key": None if row["url"] is None else sha1(row["url"]),
            "title": page.title,
            "blocked": page.blocked,
            "page_count": page.count,
            "buildings": len(page.buildings),
            "records": len(page.records),
        }


@expected
def resolve_page_count(data):
    for run_fetches in group_by(log(data), RUN_KEY).values():
        probes = [row for row in run_fetches if row["is_probe"]]
        deciding_probe = next((row for row in probes if row["page_count"] != 1), None)
        yield select_columns(
            run_fetches[0],
            RUN_KEY,
            probes=len(probes),
            total_pages=deciding_probe["page_count"] if deciding_probe else 1,
            resolved=deciding_probe is not None,
            deciding_seq=deciding_probe and deciding_probe["fetch_seq"],
            probes_needed=deciding_probe and probes.index(deciding_probe) + 1,
        )


@expected
def page_frontier(data):
    locations_by_city = group_by(data["locations"], CITY_KEY)
    for plan in plans(data).values():
        for page_number in range(1, plan["total_pages"] + 1):
            row = plan | {
                "listing_page": page_number,
                "page_url": build_page_url(plan, page_number),
            }
            if get_key(plan, CITY_KEY) in locations_by_city:
                yield select_columns(
                    row, [*RUN_PAGE_KEY, "total_pages", "resolved", "page_url"]
                )


@expected
def crawl_resume(data):
    attempts_by_page = group_by(attempts(data), PAGE_KEY)
    for snapshot_key, runs in group_by(plans(data).values(), SNAPSHOT_KEY).items():
        total_pages = max(run["total_pages"] for run in runs)
        for page_number in range(1, total_pages + 1):
            rows = attempts_by_page.get((*snapshot_key, page_number), [])
            if outcome_of(rows) != "accepted":
                yield select_columns(
                    runs[0],
                    SNAPSHOT_KEY,
                    listing_page=page_number,
                    total_pages=total_pages,
                    state=outcome_of(rows) if rows else "unvisited",
                    attempts=len(rows),
                    last_attempt_at=max(get_fetch_times(rows), default=None),
                    page_url=build_page_url(runs[0], page_number),
                )


def group_counted_attempts(data, key_columns) -> list[list[dict]]:
    return list(
        group_by(
            (row for row in attempts(data) if row["label"] != "ignored"), key_columns
        ).values()
    )


def next_retry_time(row: dict) -> datetime.datetime | None:
    try:
        return row["wait_seconds"] and row["fetched_at"] + datetime.timedelta(
            milliseconds=round(row["wait_seconds"] * 1000)
        )
    except OverflowError:
        return None


@expected
def page_outcome(data):
    for rows in group_counted_attempts(data, RUN_PAGE_KEY):
        yield select_columns(
            rows[0],
            RUN_PAGE_KEY,
            outcome=outcome_of(rows),
            attempts=len(rows),
            blocked_attempts=total(rows, "blocked"),
            http_errors=total(rows, "http_error"),
            records=rows[-1]["records"],
            backoff_seconds=sum(row["wait_seconds"] or 0.0 for row in rows),
            retry_after=next_retry_time(rows[-1]),
        )


@expected
def stream_page_outcomes(data):
    for rows in group_counted_attempts(data, RUN_PAGE_KEY):
        state = {"outcome": outcome_of(rows), "attempts": len(rows)}
        last_attempt = {
            "last_seq": rows[-1]["fetch_seq"],
            "records": rows[-1]["records"],
        }
        yield select_columns(rows[0], RUN_PAGE_KEY, **state, **last_attempt)


@expected
def run_summary(data):
    fetches_by_run = group_by(log(data), RUN_KEY)
    for key, plan in plans(data).items():
        run_fetches, planned_pages = fetches_by_run[key], range(
            1, plan["total_pages"] + 1
        )
        attempts_in_plan = [
            row
            for row in run_fetches
            if "attempt" in row and row["listing_page"] in planned_pages
        ]
        outcome_counts = Counter(
            map(outcome_of, group_by(attempts_in_plan, RUN_PAGE_KEY).values())
        )
        state_conditions = {
            "unresolved": not plan["resolved"],
            "finished": outcome_counts["accepted"] + outcome_counts["abandoned"]
            == len(planned_pages),
            "crashed": not run_fetches[-1]["answered"],
            "stopped": True,
        }
        yield select_columns(
            plan,
            [*RUN_KEY, "total_pages"],
            **{
                f"{name}_pages": outcome_counts[name]
                for name in ("accepted", "abandoned", "pending")
            },
            unvisited_pages=len(planned_pages) - outcome_counts.total(),
            records=total(filter_by_label(attempts_in_plan, "accepted"), "records"),
            fetches=len(run_fetches),
            last_fetched_at=max(get_fetch_times(run_fetches)),
            state=first_true(state_conditions),
        )


@expected
def fetch_health_rollup(data):
    rollup_masks = {
        "city": {},
        "prefecture": {"city": None},
        "site": dict.fromkeys(CITY_KEY),
    }
    group_columns = ["hour_start", "level", *CITY_KEY]
    expanded_rows = (
        row | mask | {"level": level, "hour_start": floor_time(row["fetched_at"], 3600)}
        for row in log(data)
        for level, mask in rollup_masks.items()
    )
    for rows in group_by(expanded_rows, group_columns).values():
        yield select_columns(
            rows[0],
            group_columns,
            fetches=len(rows),
            unanswered=len(rows) - total(rows, "answered"),
            http_errors=total(rows, "http_error"),
            blocked=total(rows, "blocked"),
            blocked_share=total(rows, "blocked") / len(rows),
            html_bytes=sum(len((row["html"] or "").encode()) for row in rows),
        )


def floor_time(
    timestamp: datetime.datetime, interval_seconds: int
) -> datetime.datetime:
    return timestamp - (timestamp - datetime.datetime(1970, 1, 1)) % seconds(
        interval_seconds
    )


@expected
def block_episodes(data):
    for run_fetches in group_by(log(data), RUN_KEY).values():
        segments = [
            list(rows)
            for _, rows in itertools.groupby(run_fetches, lambda row: row["blocked"])
        ]
        for rows, (next_fetch, *_) in zip(
            segments, [*segments[1:], [{"answered": False}]]
        ):
            if rows[0]["blocked"]:
                yield select_columns(
                    rows[0],
                    RUN_KEY,
                    first_seq=rows[0]["fetch_seq"],
                    last_seq=rows[-1]["fetch_seq"],
                    fetches=len(rows),
                    pages=len(group_by(rows, RUN_PAGE_KEY)),
                    started_at=min(get_fetch_times(rows)),
                    ended_at=max(get_fetch_times(rows)),
                    recovered_at=(
                        next_fetch["fetched_at"] if next_fetch["answered"] else None
                    ),
                )


@expected
def retry_yield(data):
    attempt_groups = group_counted_attempts(data, ["attempt"])
    cumulative_accepted = 0
    for rows in attempt_groups:
        label_counts = Counter(row["label"].removeprefix("retry_") for row in rows)
        cumulative_accepted += label_counts["accepted"]
        yield {
            "attempt": rows[0]["attempt"],
            "pages": len(rows),
            **{
                name: label_counts[name]
                for name in ("accepted", "abandoned", "blocked", "empty")
            },
            "records": total(rows, "records"),
            "accept_rate": label_counts["accepted"] / len(rows),
            "cumulative_share": cumulative_accepted / len(attempt_groups[0]),
        }


@expected
def pacing_violations(data):
    for run_fetches in group_by(log(data), RUN_KEY).values():
        for previous, row in itertools.pairwise(run_fetches):
            gap_seconds = (row["fetched_at"] - previous["fetched_at"]).total_seconds()
            wait_seconds = previous.get("wait_seconds") or 0.0
            if gap_seconds < 1 + wait_seconds - 0.001:
                yield select_columns(
                    row,
                    [*RUN_KEY, "fetch_seq", "listing_page"],
                    previous_seq=previous["fetch_seq"],
                    gap_seconds=gap_seconds,
                    required_seconds=1 + wait_seconds,
                    kind=first_true(
                        {
                            "clock": gap_seconds < 0,
                            "backoff": wait_seconds,
                            "pause": True,
                        }
                    ),
                )


@expected
def pagination_drift(data):
    paginated_fetches = (
        row for row in filter_by_label(log(data), "accepted") if row["page_count"] != 1
    )
    plans_by_run = plans(data)
    for run_key, rows in group_by(paginated_fetches, RUN_KEY).items():
        page_counts = [row["page_count"] for row in rows]
        yield select_columns(
            plans_by_run[run_key],
            [*RUN_KEY, "total_pages"],
            readings=len(page_counts),
            min_shown=min(page_counts),
            max_shown=max(page_counts),
            last_shown=page_counts[-1],
            changes=sum(
                previous != current
                for previous, current in itertools.pairwise(page_counts)
            ),
            pages_beyond_plan=max(
                page_counts[-1] - plans_by_run[run_key]["total_pages"], 0
            ),
        )


@expected
def markup_drift(data):
    values_by_day_and_field = defaultdict(list)
    for row in attempts(data):
        for building in [] if row["blocked"] else read(row["html"]).buildings:
            building_fields = select_columns(
                building, [name for name in BUILDING_ATTRIBUTES if name != "stations"]
            )
            for fields in [building_fields, *building["units"]]:
                for name, value in fields.items():
                    values_by_day_and_field[row["crawl_date"], name].append(value)
    null_rates = {}
    for (day, name), values in sorted(values_by_day_and_field.items()):
        previous_rate, null_rates[name] = null_rates.get(name), values.count(
            None
        ) / len(values)
        yield {
            "crawl_date": day,
            "field": name,
            "checked": len(values),
            "absent": values.count(None),
            "empty": values.count(""),
            "absent_share": null_rates[name],
            "previous_share": previous_rate,
        }


@expected
def unknown_block_titles(data):
    unblocked_responses = (
        row for row in log(data) if row["answered"] and not row["blocked"]
    )
    empty_responses = (
        row for row in unblocked_responses if not read(row["html"]).buildings
    )
    for rows in group_by(empty_responses, ["title", "status"]).values():
        yield select_columns(
            rows[0],
            ["title", "status"],
            fetches=len(rows),
            cities=len(group_by(rows, CITY_KEY)),
            first_at=min(get_fetch_times(rows)),
            last_at=max(get_fetch_times(rows)),
            example_run_id=newest(rows)["run_id"],
            example_seq=newest(rows)["fetch_seq"],
        )


def planned_attempts(data) -> list[dict]:
    frontier = group_by(page_frontier(data), RUN_PAGE_KEY)
    return [row for row in attempts(data) if get_key(row, RUN_PAGE_KEY) in frontier]


@expected
def crawl_all_locations(data):
    rows = planned_attempts(data)
    latest_attempts = [
        newest(group) | {"records": None} for group in group_by(rows, PAGE_KEY).values()
    ]
    for kind, stored_rows in {
        "html": latest_attempts,
        "jsonl": get_latest_accepted_attempts(rows).values(),
    }.items():
        for row in stored_rows:
            file_fields = {
                "kind": kind,
                "object_key": file_key(kind, **select_columns(row, PAGE_KEY)),
            }
            yield select_columns(
                row | file_fields,
                [*PAGE_KEY, *file_fields, *FETCH_KEY, "fetched_at", "records"],
            )


@expected
def page_archive_sink(data):
    archive = {get_key(row, PAGE_KEY): (row, "raw_pages") for row in data["raw_pages"]}
    for key, rows in group_by(attempts(data), PAGE_KEY).items():
        if key not in archive or archive[key][0]["fetched_at"] <= max(
            get_fetch_times(rows)
        ):
            archive[key] = (newest(rows), "fetches")
    for row, source_table in archive.values():
        yield select_columns(
            row,
            [*PAGE_KEY, "fetched_at"],
            taken_from=source_table,
            **checksums(row["html"]),
        )


@expected
def incremental_ingest(data):
    return [
        record
        for row in get_latest_accepted_attempts(log(data)).values()
        for record in extract_records(row)
    ]


@expected
def publish_pages(data):
    replaced_pages = get_latest_accepted_attempts(log(data))
    unchanged_rows = [
        row for row in data["listings"] if get_key(row, PAGE_KEY) not in replaced_pages
    ]
    return unchanged_rows + [
        select_columns(record, LISTINGS.names) for record in incremental_ingest(data)
    ]


@expected
def archive_backfill(data):
    published = group_by(data["listings"], PAGE_KEY)
    backfill_rows = [
        row for row in listing_records(data) if get_key(row, PAGE_KEY) not in published
    ]
    for rows in group_by(data["listings"] + backfill_rows, SNAPSHOT_KEY).values():
        existing_rows = [row for row in rows if get_key(row, PAGE_KEY) in published]
        yield select_columns(
            rows[0],
            SNAPSHOT_KEY,
            pages_before=len(group_by(existing_rows, PAGE_KEY)),
            records_before=len(existing_rows),
            pages_added=len(group_by(rows[len(existing_rows) :], PAGE_KEY)),
            records_added=len(rows) - len(existing_rows),
            adverts_after=len(group_by(rows, ["url_key"])),
        )


@expected
def rerun_changes(data):
    merged_adverts = group_by(publish_pages(data), [*SNAPSHOT_KEY, "url_key"])
    published = group_by(data["listings"], PAGE_KEY)
    for key, new_rows in group_by(incremental_ingest(data), PAGE_KEY).items():
        if key in published:
            old_keys, new_keys = (
                {row["url_key"] for row in rows} for rows in (published[key], new_rows)
            )
            yield select_columns(
                new_rows[0],
                PAGE_KEY,
                old_records=len(published[key]),
                new_records=len(new_rows),
                kept=len(old_keys & new_keys),
                added=len(new_keys - old_keys),
                removed=len(old_keys - new_keys),
                lost=sum(
                    (*key[:3], removed_key) not in merged_adverts
                    for removed_key in old_keys - new_keys
                ),
            )


@expected
def archive_reconcile(data):
    archive = {
        get_key(page, PAGE_KEY): extract_records(page) for page in data["raw_pages"]
    }
    published = group_by(data["listings"], PAGE_KEY)
    for key in archive.keys() | published.keys():
        archived_counts, published_counts = (
            Counter(
                repr(get_key(row, [*CONTENT_COLUMNS, "url_key"]))
                for row in records_by_page.get(key, [])
            )
            for records_by_page in (archive, published)
        )
        state_conditions = {
            "not_archived": key not in archive,
            "archive_without_records": not archived_counts,
            "not_published": not published_counts,
            "same": archived_counts == published_counts,
            "different": True,
        }
        yield dict(
            zip(PAGE_KEY, key),
            archived_records=archived_counts.total() if key in archive else None,
            published_records=published_counts.total(),
            matched_records=(archived_counts & published_counts).total(),
            state=first_true(state_conditions),
        )


@expected
def archive_overwrite_losses(data):
    attempts_by_page = group_by(attempts(data), PAGE_KEY)
    for key, accepted_attempt in get_latest_accepted_attempts(log(data)).items():
        latest_attempt = newest(attempts_by_page[key])
        if not latest_attempt["records"]:
            yield select_columns(
                accepted_attempt,
                PAGE_KEY,
                archived_run_id=latest_attempt["run_id"],
                archived_seq=latest_attempt["fetch_seq"],
                cause="blocked" if latest_attempt["blocked"] else "empty",
                published_run_id=accepted_attempt["run_id"],
                published_seq=accepted_attempt["fetch_seq"],
                records=accepted_attempt["records"],
            )


def to_json_line(record: dict) -> str:
    return json.dumps(
        select_columns(record, RECORD.names), ensure_ascii=False, separators=(",", ":")
    )


@expected
def listing_jsonl_sink(data):
    for row in data["listings"]:
        shard_key = file_key("jsonl", **select_columns(row, PAGE_KEY))
        yield select_columns(
            row, [*PAGE_KEY, "url_key"], object_key=shard_key, line=to_json_line(row)
        )


@expected
def page_scan(data):
    for file in select_staged_files(data, "html"):
        if file["body"] is not None:
            metadata = {"fetched_at": file["modified_at"], **checksums(file["body"])}
            yield select_columns(file, [*PAGE_KEY, "object_key"], **metadata)


def fits(name: str, value) -> bool:
    if name == "stations":
        return type(value) is list and all(type(entry) is str for entry in value)
    if name in ("schema_version", "listing_page"):
        return type(value) is int and -(2**31) <= value < 2**31
    return type(value) is str


@expected
def shard_tree_load(data):
    for file in select_staged_files(data, "jsonl"):
        for line in (file["body"] or "").split("\n"):
            try:
                record = select_columns(json.loads(line), RECORD.names)
            except (ValueError, KeyError, TypeError):
                continue
            if all(itertools.starmap(fits, record.items())):
                yield select_columns(file, ["object_key", *SNAPSHOT_KEY], **record)


@expected
def publish_into_tree(data):
    def build_manifest_entry(key: str, attempt: dict, **values) -> dict:
        action = (
            "kept" if not attempt else "replaced" if key in existing_files else "added"
        )
        source = {name: attempt.get(name) for name in FETCH_KEY}
        return {"object_key": key, "action": action, **source, "records": None} | values

    existing_files = {file["object_key"]: file["body"] for file in data["staged_files"]}
    existing_checksums = {
        key: None if body is None else sha1(body)
        for key, body in existing_files.items()
    }
    manifest = {
        key: build_manifest_entry(key, {}, body_sha1=checksum)
        for key, checksum in existing_checksums.items()
    }
    for row in map(newest, group_by(attempts(data), PAGE_KEY).values()):
        key = file_key("html", **select_columns(row, PAGE_KEY))
        manifest[key] = build_manifest_entry(key, row, body_sha1=sha1(row["html"]))
    for row in get_latest_accepted_attempts(log(data)).values():
        key = file_key("jsonl", **select_columns(row, PAGE_KEY))
        manifest[key] = build_manifest_entry(
            key, row, records=row["records"], body_sha1=None
        )
    return manifest.values()


@expected
def stream_tree_ingest(data):
    valid_line_counts = Counter(row["object_key"] for row in shard_tree_load(data))
    files = [
        file | {"kind": kind}
        for kind in ("html", "jsonl")
        for file in select_staged_files(data, kind)
    ]
    for page_files in group_by(files, PAGE_KEY).values():
        html_records = good_lines = bad_lines = None
        for file in (file for file in page_files if file["body"] is not None):
            if file["kind"] == "html":
                html_records = len(read(file["body"]).records)
            else:
                good_lines = valid_line_counts[file["object_key"]]
                bad_lines = sum(line.strip() != "" for line in file["body"].split("\n"))
                bad_lines -= good_lines
        state_conditions = {
            "unreadable": any(file["body"] is None for file in page_files),
            "no_html": html_records is None,
            "no_shard": good_lines is None,
            "complete": (good_lines, bad_lines) == (html_records, 0),
            "damaged": True,
        }
        counts = {
            "html_records": html_records,
            "good_lines": good_lines,
            "bad_lines": bad_lines,
        }
        modified_at = max(file["modified_at"] for file in page_files)
        yield select_columns(
            page_files[0],
            PAGE_KEY,
            modified_at=modified_at,
            **counts,
            state=first_true(state_conditions),
        )


@expected
def stream_block_rate(data):
    windowed_rows = (
        row | {"window_start": floor_time(row["fetched_at"], 300) - seconds(offset)}
        for row in log(data)
        for offset in (0, 300)
    )
    for rows in group_by(windowed_rows, [*CITY_KEY, "window_start"]).values():
        yield select_columns(
            rows[0],
            [*CITY_KEY, "window_start"],
            window_end=rows[0]["window_start"] + seconds(600),
            fetches=len(rows),
            blocked=total(rows, "blocked"),
            http_errors=total(rows, "http_error"),
            alert=len(rows) >= 5 and total(rows, "blocked") >= len(rows) / 2,
        )


@expected
def stream_new_listings(data):
    advert_key = [*CITY_KEY, "url_key"]
    seen = set(group_by(data["listings"], advert_key))
    value_columns = ["url", "property_name", "monthly_rent", "madori", "menseki"]
    for row in sorted(
        attempts(data), key=lambda row: (row["fetched_at"], row["fetch_seq"])
    ):
        for record in extract_records(row):
            if get_key(record, advert_key) not in seen:
                seen.add(get_key(record, advert_key))
                values = select_columns(record, value_columns)
                yield select_columns(
                    record, advert_key, first_fetched_at=row["fetched_at"], **values
                )


@expected
def building_unnest(data):
    for row in data["raw_pages"]:
        page = read(row["html"])
        for position, building in enumerate(page.buildings):
            fields = {
                "property_name": building["property_name"],
                "defect": find_defect(building),
            }
            yield select_columns(
                row,
                PAGE_KEY,
                building_pos=position,
                **fields,
                kept=position < len(page.kept),
            )


@expected
def record_json(data):
    return [
        select_columns(record, UNIT_KEY, line=to_json_line(record))
        for record in listing_records(data)
    ]


@expected
def url_key(data):
    for (url,), rows in group_by(data["listings"], ["url"]).items():
        mismatch_count = sum(row["url_key"] != sha1(url) for row in rows)
        yield {
            "url": url,
            "records": len(rows),
            "miskeyed": mismatch_count,
            "url_key": sha1(url),
        }


@expected
def strip_text(data):
    for row in log(data):
        if (html := row["html"]) is not None:
            yield select_columns(
                row, FETCH_KEY, length=len(html), stripped_length=len(html.strip())
            )


@expected
def crawl_date(data):
    for rows in group_by(log(data), RUN_KEY).values():
        other_day_count = sum(
            row["fetched_at"].date() != row["crawl_date"] for row in rows
        )
        yield select_columns(
            rows[0], RUN_KEY, fetches=len(rows), on_other_days=other_day_count
        )


@expected
def retry_backoff(data):
    for row in filter_by_label(log(data), "retry_blocked", "retry_empty"):
        output_columns = [*FETCH_KEY, *PAGE_KEY, "attempt", "wait_seconds"]
        yield select_columns(row, output_columns, retry_after=next_retry_time(row))


@expected
def latest_page_snapshot(data):
    for row in map(newest, group_by(attempts(data), PAGE_KEY).values()):
        yield select_columns(
            row, [*PAGE_KEY, "fetched_at", *FETCH_KEY], **checksums(row["html"])
        )


def described_archive(data):
    for row in data["raw_pages"]:
        page = read(row["html"])
        yield row | vars(page) | {
            "page_count": page.count,
            "crawl_ts": row["fetched_at"].isoformat(timespec="seconds") + "+00:00Z",
            "page_url": build_page_url(row, row["listing_page"]),
            "shard_key": file_key("jsonl", **select_columns(row, PAGE_KEY)),
            "archive_key": file_key("html", **select_columns(row, PAGE_KEY)),
        }


def columns(source, *column_names, unless: str | None = None):
    """Build a job that selects columns from ``source``, skipping rows whose ``unless`` column is truthy."""
    return lambda data: [
        select_columns(row, column_names) for row in source(data) if not row.get(unless)
    ]


_FLAG_COLUMNS = [
    "is_probe",
    "answered",
    "http_error",
    "title",
    "blocked",
    "page_count",
    "records",
]
_FETCH_COLUMNS = [*FETCH_KEY, *PAGE_KEY]
EXPECTED |= {
    "fetch_flags": columns(log, *_FETCH_COLUMNS, *_FLAG_COLUMNS),
    "http_error_flag": columns(log, *FETCH_KEY, "status", "http_error"),
    "attempt_labels": columns(
        attempts, *_FETCH_COLUMNS, "attempt", "records", "label", "wait_seconds"
    ),
    "attempt_number": columns(attempts, *_FETCH_COLUMNS, "attempt"),
    "page_record_counts": columns(attempts, *_FETCH_COLUMNS, "records"),
    "parse_pages": columns(
        described_archive, *PAGE_KEY, "title", "last_page_item", "buildings"
    ),
    "page_count": columns(described_archive, *PAGE_KEY, "last_page_item", "page_count"),
    "soft_block_filter": columns(
        described_archive, *PAGE_KEY, "title", unless="blocked"
    ),
    "crawl_ts": columns(described_archive, *PAGE_KEY, "fetched_at", "crawl_ts"),
    "page_url": columns(described_archive, *PAGE_KEY, "page_url"),
    "object_keys": columns(described_archive, *PAGE_KEY, "shard_key", "archive_key"),
    "building_fields": columns(
        building_rows, *BUILDING_KEY, *BUILDING_ATTRIBUTES[:2], *BUILDING_ATTRIBUTES[3:]
    ),
    "station_list": columns(building_rows, *BUILDING_KEY, "stations"),
    "building_unit_flatten": columns(archive_units, *UNIT_KEY, *BUILDING_ATTRIBUTES),
    "unit_fields": columns(archive_units, *UNIT_KEY, *SPANS),
    "unit_floor": columns(archive_units, *UNIT_KEY, "apartment_floor"),
    "detail_url": columns(archive_units, *UNIT_KEY, "href", "url"),
    "unit_reject_filter": columns(
        archive_units, *UNIT_KEY, *SPANS, "href", "apartment_floor", unless="missing"
    ),
    "rerun_merge": publish_pages,
}
