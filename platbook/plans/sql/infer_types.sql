-- uses: raw_values
SELECT
    column_name,
    CASE
        WHEN count(value) > count(numeral) OR NOT bool_or(counted) THEN 'string'
        WHEN count(*) FILTER (counted) = count(TRY_CAST(numeral AS BIGINT)) FILTER (numeral SIMILAR TO '[+-]?[0-9]+')
            THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(*) FILTER (counted) - count(value) AS missing,
    count(value) - count(numeral) AS non_numeric
FROM raw_values
WHERE dataset = 'records'
GROUP BY column_name
