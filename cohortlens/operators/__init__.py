"""DataFrame-to-DataFrame analytics over the loan-performance panel."""
