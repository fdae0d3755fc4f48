"""End-to-end jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame.

Modules: activity (event-table grids), grid_jobs and grid_analysis (starting cells and
their histories), rules (stored rule sets), log_tables (the keyed log), counted_cells
(contribution rows and windows), stream_jobs (streaming jobs run to completion), and
grid_sql (builders of the DuckDB statements that state grid results).
"""
