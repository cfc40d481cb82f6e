"""Import, consolidate and export raw CSV files."""
