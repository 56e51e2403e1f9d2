"""Readers and writers for source files, the raw zone, warehouse tables, exports and saved models."""
