"""Data sources and sinks: tables, till files, workbooks, extracts and the catalog."""
