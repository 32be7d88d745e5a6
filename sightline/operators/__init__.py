"""Reusable DataFrame -> DataFrame operators.

They take column names as arguments and know nothing about the wildlife
model; ``sightline.plans`` composes them into the published tables.
"""
