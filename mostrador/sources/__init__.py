"""Readers for landing files and extracts, and storage for tables and intermediate results."""
