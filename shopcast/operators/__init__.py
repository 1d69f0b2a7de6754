"""DataFrame-to-DataFrame operators: filters, per-user features, labels, joins, metrics,
rankings, quality checks, reports and sketch-based estimates."""
