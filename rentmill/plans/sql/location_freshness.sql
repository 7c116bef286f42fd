SELECT
    prefecture, city,
    listed IS NOT NULL AS listed,
    coalesce(days, 0) AS snapshots,
    first_date, last_date,
    (last_date - first_date + 1 - days)::INT AS missed_days,
    (max(last_date) OVER () - last_date)::INT AS days_behind,
    records AS last_records
FROM (SELECT DISTINCT prefecture, city, true AS listed FROM locations)
FULL JOIN (
    SELECT *, ordinal AS days FROM snapshots WHERE crawl_date = last_date
) USING (prefecture, city)
