"""Metrics kept current from input tables read as streams."""
