"""Spark jobs that process a bank's CDC feed into landing files, a warehouse and reporting marts."""

__version__ = "0.1.0"
