"""Readers for persisted tables, paper file deliveries, corrupt files and exported graphs."""
