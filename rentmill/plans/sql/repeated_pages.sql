SELECT
    crawl_date, prefecture, city, listing_page,
    min(listing_page) OVER (PARTITION BY crawl_date, prefecture, city, links) AS first_page,
    len(links) AS url_keys,
    records
FROM (
    SELECT
        crawl_date, prefecture, city, listing_page,
        list_sort(list(DISTINCT url_key)) AS links,
        count(*) AS records
    FROM listings
    GROUP BY ALL
)
QUALIFY listing_page > first_page
