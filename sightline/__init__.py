"""sightline: wildlife-monitoring analytics on Spark.

The package cleans landed sightings, protected areas, a species catalogue and
population censuses, models them as a star schema and computes protected-area
matches, population trends and regional diversity, with incremental upserts,
type-2 history, streaming maintenance and data-quality checks.

Layout:
    functions/  Column expressions (text, numbers, dates, keys)
    sources/    reading raw tables and seeds, publishing tables
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the model: cleaning, normalised tables, marts, reports, jobs
    streaming/  Structured Streaming maintenance of sightings and counts
"""

__version__ = "0.1.0"
