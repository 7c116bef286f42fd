SELECT *
FROM (
    SELECT
        object_key,
        unnest(if(is_html IS NULL, ['stray'], [
            if(staged_files.body IS NULL, 'unreadable', NULL),
            if(NOT is_html AND known.body = '', 'empty_shard', NULL),
            if(NOT is_html AND right(known.body, 1) NOT IN ('', chr(10)), 'torn_shard', NULL),
            if(files = 1, if(is_html, 'no_shard', 'no_html'), NULL)
        ])) AS finding,
        crawl_date, prefecture, city, listing_page
    FROM staged_files
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY crawl_date, prefecture, city, listing_page) AS files
        FROM page_files
    ) AS known USING (object_key)
)
WHERE finding IS NOT NULL
