"""End-to-end jobs that read inputs, apply operators, and write output tables and reports."""
