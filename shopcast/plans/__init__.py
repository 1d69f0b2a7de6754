"""Multi-step plans: snapshots, multi-cutoff series, merged profile tables and the forecast."""
