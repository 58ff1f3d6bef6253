"""End-to-end plans built from the operators: reports, audits, increments."""
