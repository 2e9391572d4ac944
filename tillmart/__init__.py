"""Grocery sales and coupon campaign analytics on Spark, from raw point-of-sale exports to a published star schema."""

__version__ = "0.1.0"
