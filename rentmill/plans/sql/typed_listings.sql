SELECT
    crawl_date, prefecture, city, listing_page, url_key,
    CASE WHEN crawl_ts SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\+00:00)?Z'
        THEN try_strptime(left(crawl_ts, 19), '%Y-%m-%dT%H:%M:%S')
    END AS crawled_at,
    madori,
    yen[1] AS rent_yen,
    yen[2] AS fee_yen,
    yen[3] AS deposit_yen,
    yen[4] AS gratuity_yen,
    area AS area_m2,
    coalesce(
        try_cast(regexp_extract(sizes[2], '^(\d{1,7})(-\d{1,7})?階$', 1) AS INT),
        -try_cast(regexp_extract(sizes[2], '^B(\d{1,7})階$', 1) AS INT)
    ) AS floor_number,
    age AS age_years,
    if(
        sizes[4] = '平屋',
        1,
        try_cast(regexp_extract(sizes[4], '^(地下\d{1,7}地上)?(\d{1,7})階建$', 2) AS INT)
    ) AS storeys,
    walk AS walk_minutes
FROM measured
