"""Land use, tax, assessment and ownership analyses. All expect current records: one row per parcel and year."""
