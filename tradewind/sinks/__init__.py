"""Output sinks: stored tables and export directories for downstream consumers."""
