"""Pipelines that chain the landing stream, the warehouse load and mart publishing."""
