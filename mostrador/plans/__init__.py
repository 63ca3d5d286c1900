"""Warehouse tables and loads: raw files (bronze), typed entities (silver) and the star schema (gold)."""
