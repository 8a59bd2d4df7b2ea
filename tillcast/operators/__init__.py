"""Reusable DataFrame operators. Each takes and returns DataFrames and triggers no action,
except where a step must be materialised (noted in its docstring)."""
