"""Shelflake: a Spark data lake for book catalogues scraped from the web."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
