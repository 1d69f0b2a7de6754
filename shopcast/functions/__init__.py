"""Column expressions: date ranges and windows, categorical encodings, list scores."""
