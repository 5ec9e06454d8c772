-- uses: typed_records
SELECT
    * EXCLUDE (record_no, unparsed) REPLACE (
        upper(parcel_address) AS parcel_address,
        upper(owner) AS owner,
        upper(owner_address) AS owner_address,
        upper(sale_status) AS sale_status,
        upper(tax_status) AS tax_status,
        upper(township) AS township
    ),
    record_no,
    count(*) OVER (PARTITION BY parcel_number, year) AS versions
FROM typed_records
WHERE parcel_number IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY parcel_number, year)
