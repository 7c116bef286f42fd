SELECT
    prefecture, city, station,
    count(*) AS mentions,
    (SELECT count(*) FROM listings) AS total_records
FROM (SELECT prefecture, city, unnest(named) AS station FROM measured)
GROUP BY prefecture, city, station
HAVING 200 * count(*) >= (SELECT count(*) FROM listings)
