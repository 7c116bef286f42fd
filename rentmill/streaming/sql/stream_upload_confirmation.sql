SELECT
    page_files.object_key, modified_at,
    count(DISTINCT upload_id) AS tries,
    coalesce(bool_or(succeeded), false) AS confirmed,
    min(finished_at) FILTER (succeeded) AS confirmed_at
FROM page_files
LEFT JOIN uploads
    ON uploads.object_key = page_files.object_key
    AND finished_at BETWEEN modified_at AND modified_at + INTERVAL 600 SECONDS
WHERE due
GROUP BY page_files.object_key, modified_at
