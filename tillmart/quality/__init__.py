"""Data quality checks: raw table profiling, per-layer audits and star schema constraints."""
