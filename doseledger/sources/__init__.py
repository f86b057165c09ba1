"""Readers and writers for landing CSV files, exports and warehouse tables."""
