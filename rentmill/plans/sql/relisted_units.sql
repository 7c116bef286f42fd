SELECT
    prefecture, city, fresh.url_key, fresh.first_seen,
    ended.url_key AS previous_key,
    (fresh.first_seen - ended.last_seen)::INT AS gap_days,
    ended.rent AS old_rent_yen,
    debut.rent AS new_rent_yen
FROM latest AS fresh
JOIN (SELECT prefecture, city, url_key, crawl_date AS first_seen, rent FROM sightings) AS debut
    USING (prefecture, city, url_key, first_seen)
JOIN latest AS ended USING (prefecture, city, flat)
WHERE gap_days BETWEEN 1 AND 14
QUALIFY row_number() OVER (
    PARTITION BY prefecture, city, fresh.url_key ORDER BY gap_days, previous_key
) = 1
