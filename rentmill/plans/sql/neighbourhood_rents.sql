SELECT
    prefecture, city,
    regexp_replace(folded[2], '[0-9-]+$', '') AS neighbourhood,
    count(*) AS adverts,
    sum(rent)::DOUBLE / sum(area) AS rent_per_m2,
    rent_per_m2 * sum(sum(area)) OVER whole_city / sum(sum(rent)) OVER whole_city AS city_ratio,
    count(*) / sum(count(*)) OVER whole_city AS city_share
FROM latest
WHERE live AND priced
GROUP BY prefecture, city, neighbourhood
WINDOW whole_city AS (PARTITION BY prefecture, city)
