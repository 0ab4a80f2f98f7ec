"""End-to-end batch jobs that load, maintain, export or publish tables."""
