-- uses: records_with_use
WITH members AS (
    SELECT parcel_number, min(year) AS cohort_year, count(*) OVER (PARTITION BY min(year)) AS cohort_size
    FROM records_with_use
    WHERE total_unpaid > 0
    GROUP BY parcel_number
),
followed AS (
    SELECT *, min(year) FILTER (sale_status = 'FORFEITED') OVER (PARTITION BY parcel_number) AS forfeited_in
    FROM records_with_use
    JOIN members USING (parcel_number)
    WHERE year >= cohort_year
)
SELECT
    cohort_year,
    year - cohort_year AS years_after,
    cohort_size,
    count(*) AS observed,
    count(*) FILTER (total_unpaid > 0) AS delinquent,
    count(*) FILTER (land_use = 'vacant') AS vacant,
    count(*) FILTER (forfeited_in <= year) AS ever_forfeited
FROM followed
GROUP BY 1, 2, 3
