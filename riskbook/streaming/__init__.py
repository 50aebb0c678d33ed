"""Structured Streaming versions of the netting, screening and enrichment jobs."""
