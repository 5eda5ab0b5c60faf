"""End-to-end jobs: read tables from a folder, run operators, write results."""
