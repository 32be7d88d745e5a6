"""Result SQL (DuckDB dialect) stating what several queries return.

Tests compare the Spark jobs with these statements over the same tables.
"""
