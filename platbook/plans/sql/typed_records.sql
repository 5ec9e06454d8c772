-- uses: cleaned_records
WITH numerals AS (
    SELECT
        *,
        regexp_extract(
            translate(COLUMNS('net_taxable|tax_rate|acreage|.*_val|total_.*'), '$,', ''),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'
        ) AS 'plain_\0'
    FROM cleaned_records
),
amounts AS (
    SELECT
        record_no, parcel_number, year, parcel_address, owner, owner_address, sale_status, property_class, tax_status,
        TRY_CAST(plain_net_taxable AS DECIMAL(18, 2)) AS net_taxable,
        TRY_CAST(plain_tax_rate AS DECIMAL(12, 6)) AS tax_rate,
        TRY_CAST(plain_total_tax AS DECIMAL(18, 2)) AS total_tax,
        township,
        TRY_CAST(plain_acreage AS DECIMAL(14, 4)) AS acreage,
        TRY_CAST(plain_homesite_val AS DECIMAL(18, 2)) AS homesite_val,
        TRY_CAST(plain_dwelling_val AS DECIMAL(18, 2)) AS dwelling_val,
        TRY_CAST(plain_dept_rev_val AS DECIMAL(18, 2)) AS dept_rev_val,
        TRY_CAST(plain_total_billed AS DECIMAL(18, 2)) AS total_billed,
        TRY_CAST(plain_total_unpaid AS DECIMAL(18, 2)) AS total_unpaid,
        list_count([
            n.net_taxable, n.tax_rate, n.total_tax, n.acreage, n.homesite_val, n.dwelling_val, n.dept_rev_val,
            n.total_billed, n.total_unpaid
        ]) AS written
    FROM numerals n
)
SELECT
    * EXCLUDE (written),
    (written - list_count([
        net_taxable, tax_rate, total_tax, acreage, homesite_val, dwelling_val, dept_rev_val, total_billed, total_unpaid
    ]))::INTEGER AS unparsed
FROM amounts
