"""End-to-end jobs: read landed tables, compose operators, publish results."""
