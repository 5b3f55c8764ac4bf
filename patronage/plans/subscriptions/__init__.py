"""subscriptions analyses."""
