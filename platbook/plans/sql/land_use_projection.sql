-- uses: records_with_use
WITH RECURSIVE known AS (
    SELECT * FROM records_with_use WHERE land_use IS NOT NULL AND township IS NOT NULL
),
moves AS (
    SELECT later.township, earlier.land_use AS from_use, later.land_use AS to_use
    FROM known later
    JOIN known earlier ON earlier.parcel_number = later.parcel_number AND earlier.year = later.year - 1
),
rates AS (
    SELECT township, from_use, to_use, count(*) / sum(count(*)) OVER (PARTITION BY township, from_use) AS rate
    FROM moves
    GROUP BY township, from_use, to_use
),
chain AS (
    SELECT township, 0 AS step, land_use, count(*)::DOUBLE AS amount
    FROM (SELECT * FROM known QUALIFY year = max(year) OVER (PARTITION BY parcel_number))
    GROUP BY township, land_use
    UNION ALL
    SELECT c.township, c.step + 1, coalesce(r.to_use, c.land_use), sum(c.amount * coalesce(r.rate, 1))
    FROM chain c
    LEFT JOIN rates r ON r.township = c.township AND r.from_use = c.land_use
    WHERE c.step < 10
    GROUP BY 1, 2, 3
)
SELECT township, step, land_use, coalesce(amount, 0) AS expected_parcels
FROM (
    SELECT township, step, unnest((SELECT list(DISTINCT land_use) FROM property_classes)) AS land_use
    FROM (SELECT DISTINCT township, step FROM chain)
)
LEFT JOIN chain USING (township, step, land_use)
