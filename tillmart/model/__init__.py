"""Transformations from raw data to the star schema: cleaning, dimensions, facts, bridges and catalogue history."""
