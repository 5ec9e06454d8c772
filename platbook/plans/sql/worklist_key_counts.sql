-- uses: township_keys
WITH copies AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY township_code, parcel, year) AS in_township,
        count(*) OVER (PARTITION BY parcel, year) AS in_all
    FROM township_keys
)
SELECT
    coalesce(township_code, 'ALL') AS township_code,
    count(*) AS n_keys,
    count(DISTINCT url) AS distinct_keys,
    CASE WHEN grouping(copies.township_code) = 1
        THEN count(DISTINCT url) FILTER (in_all > 1)
        ELSE count(DISTINCT url) FILTER (in_township > 1)
    END AS repeated_keys,
    count(DISTINCT parcel) FILTER (parcel <> '') AS parcels,
    count(*) FILTER (parcel = '') AS empty_parcels,
    count(*) FILTER (valid_year IS NULL) AS bad_years
FROM copies
GROUP BY ROLLUP (copies.township_code)
