WITH carried_over AS (
    SELECT sightings.* REPLACE (snapshots.crawl_date AS crawl_date)
    FROM sightings JOIN snapshots USING (prefecture, city)
    WHERE sightings.crawl_date = previous_date
)
SELECT
    crawl_date, prefecture, city, url_key, previous_date,
    CASE WHEN was.url IS NULL THEN 'added' WHEN now.url IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    list_filter([
        if(was.property_name <> now.property_name, 'property_name', NULL),
        if(was.location <> now.location, 'location', NULL),
        if(was.stations <> now.stations, 'stations', NULL),
        if(was.monthly_rent <> now.monthly_rent, 'monthly_rent', NULL),
        if(was.management_fee <> now.management_fee, 'management_fee', NULL),
        if(was.deposit <> now.deposit, 'deposit', NULL),
        if(was.gratuity <> now.gratuity, 'gratuity', NULL),
        if(was.apartment_floor <> now.apartment_floor, 'apartment_floor', NULL),
        if(was.madori <> now.madori, 'madori', NULL),
        if(was.menseki <> now.menseki, 'menseki', NULL),
        if(was.building_age <> now.building_age, 'building_age', NULL),
        if(was.building_type <> now.building_type, 'building_type', NULL),
        if(was.url <> now.url, 'url', NULL)
    ], lambda field: field IS NOT NULL) AS changed_fields,
    was.monthly_rent AS old_rent,
    now.monthly_rent AS new_rent
FROM carried_over AS was
FULL JOIN sightings AS now USING (crawl_date, prefecture, city, url_key)
JOIN snapshots USING (crawl_date, prefecture, city)
WHERE previous_date IS NOT NULL AND (change <> 'changed' OR len(changed_fields) > 0)
