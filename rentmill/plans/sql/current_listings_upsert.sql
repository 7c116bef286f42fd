SELECT
    prefecture, city, url_key, property_name, location, stations, monthly_rent, management_fee,
    deposit, gratuity, apartment_floor, madori, menseki, building_age, building_type, url,
    first_seen, last_seen, days_seen, first_monthly_rent, live
FROM latest
JOIN (
    SELECT prefecture, city, url_key, crawl_date AS first_seen, monthly_rent AS first_monthly_rent
    FROM sightings
) USING (prefecture, city, url_key, first_seen)
