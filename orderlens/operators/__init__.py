"""Table-level building blocks: calendars, enrichment, quality checks, profiling,
sampling, synthesis, anomaly injection and verification."""
