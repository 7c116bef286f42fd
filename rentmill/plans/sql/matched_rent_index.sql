WITH pairs AS (
    SELECT
        now.crawl_date, prefecture, city,
        was.crawl_date AS previous_date,
        now.rent / was.rent AS ratio
    FROM sightings AS now JOIN sightings AS was USING (prefecture, city, url_key)
    WHERE now.rent > 0 AND was.rent > 0
)
SELECT *, 100 * product(link) OVER (PARTITION BY prefecture, city ORDER BY crawl_date) AS rent_index
FROM (
    SELECT
        crawl_date, prefecture, city,
        count(ratio) AS matched,
        count(*) FILTER (ratio < 1) AS cuts,
        count(*) FILTER (ratio > 1) AS rises,
        coalesce(exp(avg(ln(ratio))), 1) AS link
    FROM snapshots LEFT JOIN pairs USING (crawl_date, prefecture, city, previous_date)
    GROUP BY ALL
)
