"""DataFrame-to-DataFrame operators: normalisation, lookups, rollups, reports, detection."""
