"""Readers of landed tables, lookups and workbook files."""
