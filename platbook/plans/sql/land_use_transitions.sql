-- uses: records_with_use
SELECT *, parcels / sum(parcels) OVER (PARTITION BY year, from_use) AS share
FROM (
    SELECT
        later.year,
        coalesce(earlier.land_use, 'unknown') AS from_use,
        coalesce(later.land_use, 'unknown') AS to_use,
        count(*) AS parcels,
        coalesce(sum(later.acreage), 0)::DECIMAL(24, 4) AS acres
    FROM records_with_use later
    JOIN records_with_use earlier ON earlier.parcel_number = later.parcel_number AND earlier.year = later.year - 1
    GROUP BY 1, 2, 3
)
