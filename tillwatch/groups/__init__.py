"""Entity resolution for duplicate catalogue products and brands."""
