-- uses: current_records
WITH RECURSIVE links AS (
    SELECT DISTINCT owner, owner_address
    FROM current_records
    WHERE owner IS NOT NULL AND owner_address IS NOT NULL AND owner_address IS DISTINCT FROM parcel_address
),
reached AS (
    SELECT DISTINCT owner, owner AS other FROM current_records WHERE owner IS NOT NULL
    UNION
    SELECT r.owner, far.owner
    FROM reached r
    JOIN links near ON near.owner = r.other
    JOIN links far ON far.owner_address = near.owner_address
),
members AS (
    SELECT owner, min(other) AS network FROM reached GROUP BY owner
),
sizes AS (
    SELECT network, count(DISTINCT owner) AS network_owners, count(DISTINCT parcel_number) AS network_parcels
    FROM members
    JOIN current_records USING (owner)
    GROUP BY network
)
SELECT owner, network, network_owners, network_parcels FROM members JOIN sizes USING (network)
