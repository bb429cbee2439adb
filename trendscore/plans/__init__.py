"""End-to-end batch jobs and reports over a folder of stored tables."""
