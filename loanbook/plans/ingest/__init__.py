"""Ingest loans from CSV files into the raw table and publish it to external systems."""
