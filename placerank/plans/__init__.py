"""Pipelines composed from the operators: personal and nearby recommendation, conversions."""
