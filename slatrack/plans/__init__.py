"""Runnable jobs: read the landed tables from a folder and return results."""
