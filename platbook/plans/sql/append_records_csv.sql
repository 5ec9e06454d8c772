SELECT
    nullif(parcel_number, '') AS parcel_number,
    year,
    nullif(COLUMNS(* EXCLUDE (record_no, parcel_number, year)), '')
FROM record_archive
