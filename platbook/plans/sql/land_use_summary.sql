-- uses: records_with_use
SELECT
    *,
    parcels / sum(parcels) OVER place AS parcel_share,
    acres::DOUBLE / nullif(sum(acres) OVER place, 0)::DOUBLE AS acre_share
FROM (
    SELECT
        coalesce(township, 'UNKNOWN') AS township,
        year,
        coalesce(land_use, 'unknown') AS land_use,
        count(*) AS parcels,
        coalesce(sum(acreage), 0)::DECIMAL(24, 4) AS acres,
        coalesce(sum(dept_rev_val), 0)::DECIMAL(28, 2) AS assessed_value
    FROM records_with_use
    GROUP BY 1, 2, 3
)
WINDOW place AS (PARTITION BY township, year)
