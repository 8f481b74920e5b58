"""End-to-end plans: reports over a folder of tables, and jobs that read files and write results."""
