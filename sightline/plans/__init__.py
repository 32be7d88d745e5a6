"""The wildlife model: cleaning, normalised tables, marts, reports and jobs."""
