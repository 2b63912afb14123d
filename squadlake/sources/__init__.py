"""Data sources and sinks: tables, landed API responses, sheets, files and databases."""
