"""Data quality audits of landing files, raw tables and loads, covering invalid data, data loss and drift."""
