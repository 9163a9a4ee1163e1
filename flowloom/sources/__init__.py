"""Readers for CSV exports, capture directories and stored tables, plus export of tables back to files."""
