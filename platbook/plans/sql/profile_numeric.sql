-- uses: current_records
SELECT
    year,
    column_name,
    count(value) AS count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM (SELECT year, COLUMNS('net_taxable|tax_rate|acreage|.*_val|total_.*')::DOUBLE FROM current_records)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
GROUP BY year, column_name
