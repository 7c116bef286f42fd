SELECT
    crawl_date, prefecture, city, schema_version, source, crawl_ts, listing_page, property_name,
    location, stations, monthly_rent, management_fee, deposit, gratuity, apartment_floor, madori,
    menseki, building_age, building_type, url, url_key, copies, pages
FROM sightings
JOIN (
    SELECT
        crawl_date, prefecture, city, url_key,
        count(*) AS copies,
        count(DISTINCT listing_page) AS pages
    FROM listings
    GROUP BY ALL
) USING (crawl_date, prefecture, city, url_key)
