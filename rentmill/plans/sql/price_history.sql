SELECT
    prefecture, city, url_key,
    (row_number() OVER advert)::INT AS version,
    monthly_rent, management_fee, deposit, gratuity,
    min(crawl_date) AS valid_from,
    lead(min(crawl_date)) OVER advert AS valid_to,
    count(*) AS sightings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY prefecture, city, url_key ORDER BY crawl_date)
        - row_number() OVER (
            PARTITION BY prefecture, city, url_key, monthly_rent, management_fee, deposit, gratuity
            ORDER BY crawl_date
        ) AS stretch
    FROM sightings
)
GROUP BY prefecture, city, url_key, monthly_rent, management_fee, deposit, gratuity, stretch
WINDOW advert AS (PARTITION BY prefecture, city, url_key ORDER BY min(crawl_date))
