"""orders analyses."""
