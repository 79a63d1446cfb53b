"""Batch jobs that repair, rebuild, compact or serve stored tables."""
