-- Terms that the other statements share.
WITH
-- Display text with plain digits, station entries in parts, and the folded fields of a flat.
spelled AS (
    SELECT
        *,
        [
            translate(price, '０１２３４５６７８９,', '0123456789')
            FOR price IN [monthly_rent, management_fee, deposit, gratuity]
        ] AS prices,
        [
            translate(size, '０１２３４５６７８９', '0123456789')
            FOR size IN [menseki, apartment_floor, building_age, building_type]
        ] AS sizes,
        [
            regexp_extract(
                entry,
                '^([^/ ]+)/([^/ ]+) (?:バス([0-9０-９]{1,7})分 \(バス停\)[^/ ]+ )?歩([0-9０-９]{1,7})分$',
                ['line', 'station', 'bus', 'foot']
            )
            FOR entry IN stations
        ] AS entries,
        [
            translate(
                regexp_replace(field, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
                || array_to_string([chr(code::INT) FOR code IN range(65281, 65375)], ''),
                'abcdefghijklmnopqrstuvwxyz'
                || lower(array_to_string([chr(code::INT) FOR code IN range(33, 127)], ''))
            )
            FOR field IN [property_name, location, apartment_floor, madori, menseki]
        ] AS folded
    FROM listings
),

-- Every listings row with its display text read.
measured AS (
    SELECT
        *,
        [
            CASE
                WHEN price = '-' THEN 0
                WHEN price SIMILAR TO '\d{1,7}円' THEN try_cast(rtrim(price, '円') AS BIGINT)
                WHEN price SIMILAR TO '\d{1,7}(\.\d{1,4})?万円'
                    THEN (try_cast(rtrim(price, '万円') AS DECIMAL(18, 4)) * 10000)::BIGINT
            END
            FOR price IN prices
        ] AS yen,
        yen[1] AS rent,
        try_cast(regexp_extract(sizes[1], '^(\d{1,7}(\.\d{1,2})?)m2$', 1) AS DECIMAL(9, 2)) AS area,
        coalesce(rent > 0 AND area > 0, false) AS priced,
        if(
            sizes[3] = '新築', 0, try_cast(regexp_extract(sizes[3], '^築(\d{1,7})年(以上)?$', 1) AS INT)
        ) AS age,
        [
            {
                'line': nullif(entry.line, ''),
                'station': nullif(entry.station, ''),
                'bus': try_cast(translate(entry.bus, '０１２３４５６７８９', '0123456789') AS INT),
                'foot': try_cast(translate(entry.foot, '０１２３４５６７８９', '0123456789') AS INT)
            }
            FOR entry IN entries
        ] AS ways,
        list_min([way.foot FOR way IN ways IF way.bus IS NULL]) AS walk,
        list_distinct([way.station FOR way IN ways]) AS named,
        if(list_contains(folded, ''), NULL, folded) AS flat
    FROM spelled
),

sightings AS (
    SELECT *
    FROM measured
    QUALIFY row_number() OVER (
        PARTITION BY prefecture, city, url_key, crawl_date
        ORDER BY
            crawl_ts DESC, listing_page DESC, schema_version DESC, source DESC, property_name DESC,
            location DESC, [coalesce('+' || entry, '') FOR entry IN stations] DESC,
            monthly_rent DESC, management_fee DESC, deposit DESC, gratuity DESC,
            apartment_floor DESC, madori DESC, menseki DESC, building_age DESC, building_type DESC,
            url DESC
    ) = 1
),

snapshots AS (
    SELECT
        crawl_date, prefecture, city,
        count(*) AS records,
        count(DISTINCT url_key) AS adverts,
        row_number() OVER days AS ordinal,
        lag(crawl_date) OVER days AS previous_date,
        min(crawl_date) OVER days AS first_date,
        max(crawl_date) OVER (PARTITION BY prefecture, city) AS last_date
    FROM listings
    GROUP BY crawl_date, prefecture, city
    WINDOW days AS (PARTITION BY prefecture, city ORDER BY crawl_date)
),

-- Each advert's last sighting.
latest AS (
    SELECT
        sightings.*,
        first_date,
        min(crawl_date) OVER advert AS first_seen,
        crawl_date AS last_seen,
        count(*) OVER advert AS days_seen,
        crawl_date = last_date AS live
    FROM sightings JOIN snapshots USING (crawl_date, prefecture, city)
    WINDOW advert AS (PARTITION BY prefecture, city, url_key)
    QUALIFY crawl_date = max(crawl_date) OVER advert
),

-- The staged files that are not stray.
page_files AS (
    SELECT
        object_key, modified_at, body,
        try_cast(path.day AS DATE) AS crawl_date,
        path.prefecture,
        path.city,
        try_cast(path.page AS INT) AS listing_page,
        path.name LIKE 'html/%' AS is_html,
        body IS NOT NULL AND (is_html OR body <> '') AS due
    FROM (
        SELECT *, regexp_extract(
            object_key,
            '^data/raw/example/crawl_date=([^/]+)/prefecture=([^/]+)/city=([^/]+)/(\D*(\d+).*)$',
            ['day', 'prefecture', 'city', 'name', 'page']
        ) AS path
        FROM staged_files
    )
    WHERE path.day = strftime(crawl_date, '%Y-%m-%d')
        AND year(crawl_date) BETWEEN 1 AND 9999
        AND listing_page BETWEEN 1 AND 999999999
        AND path.name IN (
            printf('page-%06d-part-0000.jsonl.gz', listing_page),
            printf('html/page-%06d.html.gz', listing_page)
        )
)
