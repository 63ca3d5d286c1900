"""Entity resolution for duplicate customers and products."""
