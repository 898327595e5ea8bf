"""Readers and writers: landed tables, CSV files, legacy CSV lines and workbooks."""
