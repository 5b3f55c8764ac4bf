"""delivery analyses."""
