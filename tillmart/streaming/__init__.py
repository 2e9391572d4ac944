"""Structured Streaming jobs that incrementally update tables from transactions and coupon redemptions.

Records can arrive months late and must still count towards their sale date, so no job sets a watermark. State that
grows with the number of sale lines is stored in append-only tables partitioned by month, and each micro-batch reads
only the dates it contains. Spark's state store is used only for bounded per-household state.

Every job takes a ``day_one``, which is fixed on the first run. Restarting with a different value is rejected.
"""
