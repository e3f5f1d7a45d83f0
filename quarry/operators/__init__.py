"""Reusable DataFrame operators. Each takes and returns DataFrames and stays in Spark's planner."""
