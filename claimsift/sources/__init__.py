"""Readers and writers for input CSV files, exports and stored tables."""
