-- uses: typed_records
SELECT
    year,
    column_name,
    count(value) AS count,
    count(*) - count(value) AS nulls,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    max(value) AS max
FROM (SELECT year, COLUMNS('net_taxable|tax_rate|acreage|.*_val|total_.*')::DOUBLE FROM typed_records)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
GROUP BY year, column_name
