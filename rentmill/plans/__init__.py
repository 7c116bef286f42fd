"""Batch jobs that wire sources, operators and sinks together.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take an ``output_root``; without one they write to scratch space.
"""
