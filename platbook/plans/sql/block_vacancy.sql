-- uses: records_with_use
WITH blocks AS (
    SELECT
        left(parcel_number, 8) AS block,
        year,
        count(*) AS parcels,
        count(*) FILTER (land_use = 'vacant') AS vacant,
        count(*) FILTER (total_unpaid > 0) AS delinquent
    FROM records_with_use
    GROUP BY 1, 2
)
SELECT later.*, later.vacant / later.parcels AS vacancy_rate, later.vacant - earlier.vacant AS vacant_change
FROM blocks later
LEFT JOIN blocks earlier ON earlier.block = later.block AND earlier.year = later.year - 1
