SELECT
    prefecture, city, url_key, entry_pos, entry,
    CASE WHEN way.foot IS NULL THEN 'other' WHEN way.bus IS NULL THEN 'walk' ELSE 'bus' END AS mode,
    way.line,
    way.station,
    way.bus AS bus_minutes,
    way.foot AS walk_minutes
FROM (
    SELECT
        prefecture, city, url_key,
        unnest(range(len(stations)))::INT AS entry_pos,
        unnest(stations) AS entry,
        unnest(ways) AS way
    FROM latest
)
