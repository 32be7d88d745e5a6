"""Structured Streaming maintenance of the sightings table and its counts."""
