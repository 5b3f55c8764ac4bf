"""Restaurant loyalty: spend, visits, favourite items, membership and points."""
