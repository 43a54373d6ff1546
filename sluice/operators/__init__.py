"""DataFrame operators: ordered scans, watermarks and windows, running state,
top-k, joins and reconciliation, sequence patterns and alerts."""
