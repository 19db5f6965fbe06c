"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Each module contains one Spark job. ``tasks`` contains the array code that runs in Python workers.
It is pickled by value, so this package does not need to be installed on executors.
"""

from tellerlake.llm import tasks
from tellerlake.runtime import register_pickle_by_value

register_pickle_by_value(tasks)
