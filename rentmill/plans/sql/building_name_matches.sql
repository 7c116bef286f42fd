-- DuckDB measures edits in bytes, so each character is first replaced by a one-byte code: its place
-- among the different characters of the pair.
WITH names AS (
    SELECT DISTINCT prefecture, city, folded[2] AS location, folded[1] AS name
    FROM measured
    WHERE folded[2] <> '' AND length(folded[1]) >= 5
),
pairs AS (
    SELECT
        prefecture, city, location, a.name AS name_a, b.name AS name_b,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
        array_to_string([chr((1 + place % 127)::INT) FOR place IN range(length(alphabet))], '')
            AS codes
    FROM names AS a JOIN names AS b USING (prefecture, city, location)
    WHERE a.name < b.name
)
SELECT
    prefecture, city, location, name_a, name_b,
    levenshtein(translate(name_a, alphabet, codes), translate(name_b, alphabet, codes))::INT
        AS distance
FROM pairs
WHERE distance <= 2
