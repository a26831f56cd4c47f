"""DataFrame operators over keyed logs: filters, re-keying, tables, lookups,
ordered per-key scans, offsets, audits and reconciliation."""
