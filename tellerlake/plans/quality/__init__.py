"""Warehouse data quality: declarative checks, constraints, duplicates and customer deletion."""
