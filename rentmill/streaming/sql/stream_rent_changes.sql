SELECT
    prefecture, city, url_key, crawl_date,
    lag(crawl_date) OVER advert AS previous_date,
    lag(rent) OVER advert AS old_rent_yen,
    rent AS new_rent_yen,
    rent - lag(rent) OVER advert AS change_yen
FROM sightings
WHERE rent > 0
WINDOW advert AS (PARTITION BY prefecture, city, url_key ORDER BY crawl_date)
QUALIFY change_yen <> 0
