SELECT
    * EXCLUDE (upgradable) REPLACE (
        if(upgradable, 2, schema_version) AS schema_version,
        if(upgradable, left(crawl_ts, 19) || '+00:00Z', crawl_ts) AS crawl_ts,
        if(upgradable, sha1(url), url_key) AS url_key
    ),
    CASE WHEN schema_version = 2 THEN 'current' WHEN upgradable THEN 'upgraded' ELSE 'unsupported'
    END AS outcome,
    if(upgradable, url_key, NULL) AS previous_key
FROM (
    SELECT *,
        schema_version = 1
        AND crawl_ts SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\+00:00)?Z'
        AND try_strptime(left(crawl_ts, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS upgradable
    FROM listings
)
