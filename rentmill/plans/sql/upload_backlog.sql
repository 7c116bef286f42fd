SELECT
    object_key,
    CASE bool_or(succeeded) WHEN true THEN 'stale' WHEN false THEN 'failed' ELSE 'never_tried' END
        AS state,
    count(*) FILTER (NOT succeeded) AS failed_tries,
    max(finished_at) AS last_try_at,
    last(error_text ORDER BY finished_at, upload_id) FILTER (NOT succeeded) AS last_error,
    any_value(strlen(body)) AS body_bytes
FROM page_files LEFT JOIN (SELECT DISTINCT * FROM uploads) USING (object_key)
WHERE due
GROUP BY object_key
HAVING count(*) FILTER (succeeded AND finished_at >= modified_at) = 0
