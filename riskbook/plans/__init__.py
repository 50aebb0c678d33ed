"""Whole jobs and the query entry points over a folder of tables."""
