"""End-to-end jobs and reports, each a function of (spark, tables_dir)."""
