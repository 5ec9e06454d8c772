-- uses: typed_records
WITH texts AS (
    -- Cleaned text is never empty, so empty text can stand for null.
    SELECT
        record_no, parcel_number, year,
        coalesce(COLUMNS(* EXCLUDE (record_no, parcel_number, year, unparsed))::VARCHAR, '')
    FROM typed_records
    WHERE parcel_number IS NOT NULL
),
repeats AS (
    SELECT
        parcel_number, year,
        count(*) AS n_rows,
        min(record_no) AS first_record_no,
        max(record_no) AS last_record_no,
        list(DISTINCT [*COLUMNS(* EXCLUDE (record_no, parcel_number, year))]) AS versions
    FROM texts
    GROUP BY parcel_number, year
    HAVING count(*) > 1
)
SELECT
    * EXCLUDE (versions),
    len(versions) AS distinct_versions,
    coalesce(array_to_string(list_filter(
        [
            'parcel_address', 'owner', 'owner_address', 'sale_status', 'property_class', 'tax_status', 'net_taxable',
            'tax_rate', 'total_tax', 'township', 'acreage', 'homesite_val', 'dwelling_val', 'dept_rev_val',
            'total_billed', 'total_unpaid'
        ],
        lambda field, i: list_unique(list_transform(versions, lambda version: version[i])) > 1
    ), ','), '') AS differing_fields
FROM repeats
