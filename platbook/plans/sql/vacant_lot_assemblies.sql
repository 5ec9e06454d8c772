-- uses: records_with_use
WITH lots AS (
    SELECT *, left(parcel_number, 8) AS block, substr(parcel_number, 9, 3)::INTEGER AS lot
    FROM records_with_use
    WHERE land_use = 'vacant' AND regexp_full_match(parcel_number, '[0-9]{11}X?')
), starts AS (
    SELECT DISTINCT year, block, lot FROM lots
    WHERE NOT EXISTS (FROM lots AS l WHERE l.year = lots.year AND l.block = lots.block AND l.lot = lots.lot - 1)
)
SELECT lots.year, lots.block, starts.lot AS first_lot, max(lots.lot) AS last_lot,
    count(*) AS parcels, count(DISTINCT owner) AS owners,
    coalesce(sum(acreage), 0) AS acres, coalesce(sum(dept_rev_val), 0) AS assessed_value,
    coalesce(sum(total_unpaid) FILTER (total_unpaid > 0), 0) AS unpaid
FROM lots ASOF JOIN starts ON starts.year = lots.year AND starts.block = lots.block AND lots.lot >= starts.lot
GROUP BY ALL
