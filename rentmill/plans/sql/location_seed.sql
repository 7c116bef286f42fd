SELECT
    prefecture, city,
    count(*) AS times_listed,
    prefecture SIMILAR TO '[a-z0-9_-]+' AND city SIMILAR TO '[a-z0-9_-]+' AS usable,
    CASE WHEN usable
        THEN printf('https://listings.example/rent/%s/sa_%s/?page=1&pc=50', prefecture, city) END
        AS first_page_url
FROM locations
GROUP BY prefecture, city
