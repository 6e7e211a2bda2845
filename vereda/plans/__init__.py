"""Layer jobs and reports composed from the operators, each taking (spark, base_dir)."""
