-- uses: cleaned_records, typed_records
WITH present AS (
    UNPIVOT (
        SELECT year, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (record_no, parcel_number, year)))
        FROM cleaned_records
        GROUP BY year
    ) ON COLUMNS(* EXCLUDE (year, n_rows)) INTO NAME column_name VALUE n_present
),
usable AS (
    UNPIVOT (
        SELECT year, count(COLUMNS(* EXCLUDE (record_no, parcel_number, year, unparsed)))
        FROM typed_records
        GROUP BY year
    ) ON COLUMNS(* EXCLUDE (year)) INTO NAME column_name VALUE n_usable
)
SELECT
    year, column_name, n_rows,
    n_rows - n_present AS missing,
    n_present - n_usable AS unreadable,
    n_usable / n_rows AS usable_share
FROM present
JOIN usable USING (year, column_name)
