-- Every raw record with its white space tidied and its missing values null; amounts are still text.
-- uses: missing_values
SELECT
    record_no,
    year,
    CASE WHEN NOT list_contains((SELECT markers FROM missing_values), COLUMNS(* EXCLUDE (record_no, year)))
        THEN COLUMNS(* EXCLUDE (record_no, year))
    END
FROM (
    SELECT record_no, year, trim(regexp_replace(COLUMNS(* EXCLUDE (record_no, year)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))
    FROM record_archive
)
