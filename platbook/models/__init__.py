"""Models over current records. Each is fitted on counts and sums aggregated by Spark rather than on individual rows."""
