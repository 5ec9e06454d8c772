-- The statistics of every column of the listing, the records and the rejects.
-- uses: raw_values
WITH marked AS (
    SELECT
        *,
        count(value) OVER (PARTITION BY dataset, column_name, value) AS copies,
        count(value) OVER whole > 0 AND count(value) OVER whole = count(numeral) OVER whole AS is_numeric
    FROM raw_values
    WINDOW whole AS (PARTITION BY dataset, column_name)
)
SELECT
    dataset,
    column_name,
    count(value) AS count,
    CASE WHEN NOT is_numeric THEN count(DISTINCT value) END AS "unique",
    CASE WHEN NOT is_numeric THEN first(value ORDER BY copies DESC, value) END AS top,
    CASE WHEN NOT is_numeric THEN nullif(max(copies), 0) END AS freq,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max
FROM (SELECT *, CASE WHEN is_numeric THEN numeral::DOUBLE END AS number FROM marked)
GROUP BY dataset, column_name, is_numeric
