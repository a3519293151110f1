"""Whole jobs composed from the operators, which also write their tables."""
