"""Readers of landed data: CSV files, datastore pages, HTML link pages."""
