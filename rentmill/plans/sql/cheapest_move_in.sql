SELECT
    prefecture, city, madori,
    (row_number() OVER cheapest_first)::INT AS place,
    url_key, property_name, url, monthly_yen, move_in_yen
FROM (
    SELECT *, yen[1] + yen[2] AS monthly_yen, monthly_yen + yen[3] + yen[4] AS move_in_yen
    FROM latest
)
WHERE live AND rent > 0 AND move_in_yen IS NOT NULL
WINDOW cheapest_first AS (
    PARTITION BY prefecture, city, madori ORDER BY move_in_yen, monthly_yen, url_key
)
QUALIFY place <= 10
