"""Spark jobs that turn crawled rental-listing pages into archives, records and market data."""

import sys

from pyspark import cloudpickle

from rentmill.settings import Markup, RetryPolicy, Site

__all__ = ["Markup", "RetryPolicy", "Site"]

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
