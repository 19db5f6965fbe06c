"""Staging views, the wide view and the reporting marts."""
