SELECT
    today.crawl_date, today.prefecture, today.city, today.adverts,
    count(past.adverts)::INT AS history_days,
    median(past.adverts) AS baseline,
    today.adverts / baseline AS ratio,
    history_days >= 3 AND today.adverts < 0.75 * baseline AS alert
FROM snapshots AS today
LEFT JOIN snapshots AS past
    ON past.prefecture = today.prefecture
    AND past.city = today.city
    AND today.crawl_date - past.crawl_date BETWEEN 1 AND 7
GROUP BY today.crawl_date, today.prefecture, today.city, today.adverts
