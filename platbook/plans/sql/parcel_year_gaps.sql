-- uses: current_records, rejected_keys
WITH neighbours AS (
    SELECT earlier.parcel_number, earlier.year AS year_before, min(later.year) AS year_after
    FROM current_records earlier
    JOIN current_records later ON later.parcel_number = earlier.parcel_number AND later.year > earlier.year
    GROUP BY ALL
),
gaps AS (
    SELECT parcel_number, unnest(range(year_before + 1, year_after))::INTEGER AS year, year_before, year_after
    FROM neighbours
)
SELECT *, (SELECT count(*) FROM rejected_keys r WHERE r.parcel = g.parcel_number AND r.year = g.year) AS rejects
FROM gaps g
