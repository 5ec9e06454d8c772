-- uses: records_with_use
SELECT
    township, year, tenure, parcels,
    parcels / sum(parcels) OVER (PARTITION BY township, year) AS share,
    owners, delinquent
FROM (
    SELECT
        coalesce(township, 'UNKNOWN') AS township,
        year,
        CASE
            WHEN parcel_address = owner_address THEN 'resident'
            WHEN parcel_address <> owner_address THEN 'absentee'
            ELSE 'unknown'
        END AS tenure,
        count(*) AS parcels,
        count(DISTINCT owner) AS owners,
        count(*) FILTER (total_unpaid > 0) AS delinquent
    FROM records_with_use
    WHERE land_use = 'residential'
    GROUP BY 1, 2, 3
)
