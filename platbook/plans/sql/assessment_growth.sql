-- uses: current_records
SELECT *, 100 * product(median_ratio) OVER (PARTITION BY township ORDER BY year) AS value_index
FROM (
    SELECT
        coalesce(later.township, 'UNKNOWN') AS township,
        later.year,
        count(*) AS pairs,
        median(later.dept_rev_val::DOUBLE / earlier.dept_rev_val::DOUBLE) AS median_ratio
    FROM current_records later
    JOIN current_records earlier ON earlier.parcel_number = later.parcel_number AND earlier.year = later.year - 1
    WHERE later.property_class = earlier.property_class AND later.dept_rev_val > 0 AND earlier.dept_rev_val > 0
    GROUP BY 1, 2
)
