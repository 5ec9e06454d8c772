-- uses: current_records
WITH runs AS (
    SELECT parcel_number, owner, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS years_recorded
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY parcel_number ORDER BY year)
                - row_number() OVER (PARTITION BY parcel_number, owner ORDER BY year) AS held_by_others
        FROM current_records
        WHERE owner IS NOT NULL
    )
    GROUP BY parcel_number, owner, held_by_others
)
SELECT
    parcel_number,
    (row_number() OVER in_turn)::INTEGER AS spell_no,
    owner, first_year, last_year, years_recorded,
    lag(owner) OVER in_turn AS previous_owner,
    lead(owner) OVER in_turn IS NULL AS is_current
FROM runs
WINDOW in_turn AS (PARTITION BY parcel_number ORDER BY first_year)
