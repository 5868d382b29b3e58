"""DataFrame-to-DataFrame jobs: reports, metrics, lookups, rules and maintenance work."""
