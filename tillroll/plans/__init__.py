"""End-to-end jobs: each reads the data folder and returns one result table."""
