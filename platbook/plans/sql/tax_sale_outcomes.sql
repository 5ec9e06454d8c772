-- uses: current_records
WITH events AS (
    SELECT *, lag(sale_status) OVER (PARTITION BY parcel_number ORDER BY year) AS status_before
    FROM current_records
    WHERE sale_status IN ('SOLD', 'REDEEMED', 'FORFEITED')
)
SELECT
    sale.parcel_number,
    sale.year AS sold_year,
    sale.total_unpaid AS unpaid_when_sold,
    coalesce(lower(ending.sale_status), 'open') AS outcome,
    ending.year - sale.year AS years_to_outcome,
    ending.owner <> sale.owner AS owner_changed
FROM events sale
ASOF LEFT JOIN (SELECT * FROM events WHERE sale_status <> 'SOLD') ending
    ON sale.parcel_number = ending.parcel_number AND sale.year < ending.year
WHERE sale.sale_status = 'SOLD' AND sale.status_before IS DISTINCT FROM 'SOLD'
