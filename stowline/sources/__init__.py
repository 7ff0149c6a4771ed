"""Readers that load tables, files and raw text into typed DataFrames."""
