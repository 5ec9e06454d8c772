-- uses: current_records
WITH counts AS (
    SELECT year, column_name, value, count(value) AS copies
    FROM current_records
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        parcel_number, parcel_address, owner, owner_address, sale_status, property_class, tax_status, township
    ))
    GROUP BY year, column_name, value
)
SELECT
    year,
    column_name,
    sum(copies)::BIGINT AS count,
    count(value) AS "unique",
    first(value ORDER BY copies DESC, value) AS top,
    nullif(max(copies), 0) AS freq
FROM counts
GROUP BY year, column_name
