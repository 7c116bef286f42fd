WITH RECURSIVE tags AS (
    SELECT DISTINCT prefecture, city, [property_name, location] AS card, unnest([
        ['card', property_name, location],
        if(folded[1] <> '' AND folded[2] <> '', ['spelling', folded[1], folded[2]], NULL),
        if(contains(url, '/rent/'), ['link', url_key], NULL)
    ]) AS tag
    FROM measured
),
links AS (
    SELECT DISTINCT prefecture, city, a.card, b.card AS other
    FROM tags AS a JOIN tags AS b USING (prefecture, city, tag)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT prefecture, city, reach.card, links.other
    FROM reach JOIN links USING (prefecture, city)
    WHERE reach.other = links.card
)
SELECT
    prefecture, city,
    card[1] AS property_name,
    card[2] AS location,
    min(other)[1] AS entity_name,
    min(other)[2] AS entity_location,
    count(*) AS cards
FROM reach
GROUP BY prefecture, city, card
