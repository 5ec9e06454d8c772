-- Values are compared in cents, whose quartiles a double holds exactly.
-- uses: current_records
WITH compared AS (
    SELECT
        *,
        count(*) OVER alike AS peers,
        quantile_cont(cents, 0.25) OVER alike AS low,
        quantile_cont(cents, 0.75) OVER alike AS high
    FROM (SELECT *, (dept_rev_val::DECIMAL(24, 2) * 100)::DOUBLE AS cents FROM current_records)
    WHERE township IS NOT NULL AND property_class IS NOT NULL AND dept_rev_val IS NOT NULL
    WINDOW alike AS (PARTITION BY township, year, property_class)
)
SELECT
    parcel_number, year, dept_rev_val, peers,
    low / 100 AS p25,
    high / 100 AS p75,
    CASE WHEN cents < low THEN 'low' ELSE 'high' END AS side
FROM compared
WHERE peers >= 5 AND cents NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
