-- uses: typed_records
WITH checks AS (
    SELECT
        record_no,
        parcel_number IS NULL AS no_parcel,
        unparsed > 0 AS unreadable_amount,
        property_class IS NOT NULL AND property_class NOT IN (SELECT class_code FROM property_classes) AS unknown_class,
        township IS NOT NULL AND upper(township) NOT IN (SELECT township_name FROM townships) AS unknown_township,
        acreage < 0 AS negative_acreage,
        abs(total_tax - net_taxable::DECIMAL(24, 2) * tax_rate * 0.01) > 0.01 AS tax_mismatch,
        dept_rev_val < homesite_val::DECIMAL(24, 2) + dwelling_val AS total_too_low,
        total_unpaid > total_billed AS unpaid_over_billed
    FROM typed_records
)
SELECT record_no, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (record_no)) INTO NAME rule VALUE broken)
WHERE broken
