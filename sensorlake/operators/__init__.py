"""DataFrame-to-DataFrame operators: filters, buckets and gap filling,
deduplication, merges, reports and fleet health checks."""
