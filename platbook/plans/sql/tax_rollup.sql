-- uses: current_records
SELECT
    CASE
        WHEN township IS NULL AND year IS NULL THEN 'total'
        WHEN township IS NULL THEN 'year'
        WHEN year IS NULL THEN 'township'
        ELSE 'township_year'
    END AS grain,
    township,
    year,
    count(*) AS records,
    count(*) FILTER (tax_status = 'EXEMPT') AS exempt,
    count(*) FILTER (r.total_unpaid > 0) AS delinquent,
    coalesce(sum(r.net_taxable), 0)::DECIMAL(28, 2) AS net_taxable,
    coalesce(sum(r.total_billed), 0)::DECIMAL(28, 2) AS total_billed,
    coalesce(sum(r.total_unpaid), 0)::DECIMAL(28, 2) AS total_unpaid,
    coalesce(sum(r.total_unpaid), 0)::DOUBLE / nullif(sum(r.total_billed), 0)::DOUBLE AS unpaid_share
FROM (SELECT * REPLACE (coalesce(township, 'UNKNOWN') AS township) FROM current_records) r
GROUP BY CUBE (township, year)
HAVING count(*) > 0
