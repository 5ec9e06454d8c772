-- Every value of the listing, the records and the rejects: null if missing, and as a number too if it is a numeral.
-- Each column also has one row that is not counted, so that it is there even if its table is empty.
-- uses: missing_values
WITH cells AS (
    SELECT 'listing' AS dataset, * FROM (
        SELECT true AS counted, COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM parcel_listing
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
    UNION ALL
    SELECT 'records', * FROM (
        SELECT true AS counted, COLUMNS(* EXCLUDE (record_no))::VARCHAR FROM record_archive
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
    UNION ALL
    SELECT 'rejects', * FROM (
        SELECT true AS counted, * FROM reject_archive
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
)
SELECT
    dataset,
    column_name,
    counted,
    CASE WHEN NOT list_contains((SELECT markers FROM missing_values), written) THEN written END AS value,
    nullif(regexp_extract(
        written, '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
    ), '') AS numeral
FROM cells
