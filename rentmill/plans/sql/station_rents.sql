SELECT
    prefecture, city, station,
    count(*) AS adverts,
    avg(minutes) AS mean_walk,
    median(rent) AS median_rent,
    median(rent::DOUBLE / area) AS median_rent_per_m2,
    (rank() OVER (PARTITION BY prefecture, city ORDER BY median(rent)))::INT AS rent_rank
FROM (
    SELECT prefecture, city, url_key, rent, area, way.station AS station, min(way.foot) AS minutes
    FROM (SELECT *, unnest(ways) AS way FROM latest WHERE live AND priced)
    WHERE way.bus IS NULL AND way.foot <= 15
    GROUP BY ALL
)
GROUP BY prefecture, city, station
