WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_time + INTERVAL 300 SECONDS AS resumes
    FROM (SELECT DISTINCT * FROM fetches)
    WINDOW in_time AS (PARTITION BY prefecture, city ORDER BY fetched_at)
)
SELECT
    prefecture, city,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS fetches,
    count(*) FILTER (is_probe) AS probes,
    count(*) FILTER (html IS NULL) AS unanswered
FROM (
    SELECT *, count(*) FILTER (resumes) OVER in_time AS session
    FROM gaps
    WINDOW in_time AS (PARTITION BY prefecture, city ORDER BY fetched_at)
)
GROUP BY prefecture, city, session
