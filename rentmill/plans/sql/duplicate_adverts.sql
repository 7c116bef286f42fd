SELECT
    prefecture, city, url_key,
    min(url_key) OVER same_flat AS group_key,
    count(*) OVER same_flat AS group_size,
    rent AS rent_yen,
    arg_min(url_key, (rent, url_key)) FILTER (rent > 0) OVER same_flat AS cheapest_key,
    min(rent) FILTER (rent > 0) OVER same_flat AS cheapest_rent_yen
FROM latest
WHERE live AND flat IS NOT NULL
WINDOW same_flat AS (PARTITION BY prefecture, city, flat)
QUALIFY group_size > 1
