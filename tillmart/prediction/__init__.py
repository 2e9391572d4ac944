"""Predictive models for campaign targeting, with features built on DataFrames and models trained with Spark ML."""
