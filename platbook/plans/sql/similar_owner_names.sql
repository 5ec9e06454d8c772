-- DuckDB's levenshtein counts bytes, so each pair is first spelt with one byte for each of its characters.
-- uses: current_records
WITH users AS (
    SELECT DISTINCT owner, owner_address FROM current_records
),
pairs AS (
    SELECT a.owner AS owner_a, b.owner AS owner_b, count(*) AS shared_addresses
    FROM users a
    JOIN users b ON a.owner_address = b.owner_address AND a.owner < b.owner
    WHERE abs(length(a.owner) - length(b.owner)) <= 2
    GROUP BY 1, 2
),
spelt AS (
    SELECT
        *,
        array_to_string(list_distinct(regexp_extract_all(owner_a || owner_b, '.')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM pairs
)
SELECT
    owner_a,
    owner_b,
    levenshtein(translate(owner_a, letters, bytes), translate(owner_b, letters, bytes))::INTEGER AS distance,
    shared_addresses
FROM spelt
WHERE distance <= 2
