"""Storage layer: per-run scratch tables and persistent table sets."""
