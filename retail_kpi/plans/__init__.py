"""End-to-end jobs: read a data folder, run the operators, write or return results."""
