SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY prefecture, city ORDER BY days) AS survival
FROM (
    SELECT
        prefecture, city,
        (last_seen - first_seen + 1)::INT AS days,
        (sum(count(*)) OVER (PARTITION BY prefecture, city ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (NOT live) AS gone,
        count(*) FILTER (live) AS censored
    FROM latest
    WHERE first_seen > first_date
    GROUP BY prefecture, city, days
)
