SELECT
    crawl_date, prefecture, city,
    lag(listing_page, 1, 0) OVER (snapshot ORDER BY listing_page) + 1 AS first_missing,
    listing_page - 1 AS last_missing,
    listing_page - first_missing AS missing_pages,
    max(listing_page) OVER snapshot AS last_page
FROM (SELECT DISTINCT crawl_date, prefecture, city, listing_page FROM listings)
WHERE listing_page > 0
WINDOW snapshot AS (PARTITION BY crawl_date, prefecture, city)
QUALIFY missing_pages > 0
