-- arg_max passes over rows whose value is null.
-- uses: current_records
SELECT
    parcel_number,
    min(year) AS first_year,
    max(year) AS last_year,
    count(*)::INTEGER AS years_recorded,
    arg_max(parcel_address, year) AS parcel_address,
    arg_max(owner, year) AS owner,
    arg_max(township, year) AS township,
    arg_max(property_class, year) AS property_class,
    arg_max(acreage, year) AS acreage,
    arg_max(dept_rev_val, year) AS dept_rev_val,
    coalesce(sum(total_unpaid) FILTER (total_unpaid > 0), 0)::DECIMAL(28, 2) AS unpaid_all_years
FROM current_records
GROUP BY parcel_number
