-- uses: current_records
SELECT
    township,
    year,
    (row_number() OVER (PARTITION BY township, year ORDER BY parcels DESC, owner))::INTEGER AS owner_rank,
    owner, parcels, acres, assessed_value,
    parcels / sum(parcels) OVER (PARTITION BY township, year) AS parcel_share
FROM (
    SELECT
        coalesce(township, 'UNKNOWN') AS township,
        year,
        owner,
        count(*) AS parcels,
        coalesce(sum(acreage), 0)::DECIMAL(24, 4) AS acres,
        coalesce(sum(dept_rev_val), 0)::DECIMAL(28, 2) AS assessed_value
    FROM current_records
    WHERE owner IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY owner_rank <= 10
