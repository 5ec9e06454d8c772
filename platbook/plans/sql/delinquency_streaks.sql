-- uses: current_records
WITH streaks AS (
    SELECT
        parcel_number,
        min(year) AS first_year,
        max(year) AS last_year,
        count(*)::INTEGER AS years,
        sum(total_unpaid)::DECIMAL(28, 2) AS unpaid,
        count(*) FILTER (sale_status = 'FORFEITED') > 0 AS forfeited
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY parcel_number ORDER BY year) AS streak
        FROM current_records
        WHERE total_unpaid > 0
    )
    GROUP BY parcel_number, streak
)
SELECT s.*, CASE WHEN later.total_unpaid IS NULL THEN 'unknown' ELSE 'cleared' END AS ending
FROM streaks s
LEFT JOIN current_records later ON later.parcel_number = s.parcel_number AND later.year = s.last_year + 1
