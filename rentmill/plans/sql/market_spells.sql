WITH steps AS (
    SELECT
        prefecture, city, url_key, crawl_date,
        coalesce(ordinal - lag(ordinal) OVER advert > 2, true) AS starts
    FROM sightings JOIN snapshots USING (crawl_date, prefecture, city)
    WINDOW advert AS (PARTITION BY prefecture, city, url_key ORDER BY crawl_date)
),
spells AS (
    SELECT
        prefecture, city, url_key, spell,
        min(crawl_date) AS start_date,
        max(crawl_date) AS end_date,
        (end_date - start_date + 1)::INT AS days,
        count(*) AS sightings
    FROM (
        SELECT *, (sum(starts::INT) OVER advert)::INT AS spell
        FROM steps
        WINDOW advert AS (PARTITION BY prefecture, city, url_key ORDER BY crawl_date)
    )
    GROUP BY prefecture, city, url_key, spell
)
SELECT *, (
    SELECT count(*) >= 2
    FROM snapshots
    WHERE prefecture = spells.prefecture AND city = spells.city AND crawl_date > end_date
) AS ended
FROM spells
