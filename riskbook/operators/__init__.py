"""DataFrame-in, DataFrame-out operators of the book's jobs."""
