SELECT
    prefecture, city, property_name, location,
    count(*) AS adverts,
    list_sort(list_distinct(flatten(list(stations)))) AS stations,
    min(nullif(rent, 0)) AS min_rent_yen,
    max(nullif(rent, 0)) AS max_rent_yen,
    list(struct_pack(url_key, apartment_floor, madori, menseki, monthly_rent) ORDER BY url_key)
        AS units
FROM latest
WHERE live
GROUP BY ALL
