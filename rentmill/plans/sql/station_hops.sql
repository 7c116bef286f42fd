WITH RECURSIVE mentions AS (SELECT prefecture, city, url_key, unnest(named) AS station FROM latest),
counted AS (
    SELECT
        prefecture, city, station,
        count(*) AS adverts,
        first(station) OVER (PARTITION BY prefecture, city ORDER BY count(*) DESC, station) AS hub,
        count(*) OVER (PARTITION BY prefecture, city) AS city_stations
    FROM mentions
    GROUP BY prefecture, city, station
),
neighbours AS (
    SELECT DISTINCT prefecture, city, a.station, b.station AS other
    FROM mentions AS a JOIN mentions AS b USING (prefecture, city, url_key)
),
walks AS (
    SELECT prefecture, city, station, city_stations, 0 AS steps FROM counted WHERE station = hub
    UNION
    SELECT prefecture, city, other, city_stations, steps + 1
    FROM walks JOIN neighbours USING (prefecture, city, station)
    WHERE steps < city_stations
)
SELECT prefecture, city, station, adverts, hub, min(steps) AS hops
FROM counted LEFT JOIN walks USING (prefecture, city, station)
GROUP BY ALL
