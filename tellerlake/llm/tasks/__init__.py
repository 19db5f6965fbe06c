"""NumPy and Arrow routines that the corpus jobs run on Python workers.

These modules are shipped to executors, so they do not use a Spark session. Each processes its
input in slices, bounding memory use by one slice or the longest text, whichever is larger.
"""
