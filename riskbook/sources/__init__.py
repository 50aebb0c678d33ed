"""Readers, schema binding and versioned output tables."""
