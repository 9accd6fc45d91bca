"""PySpark jobs for line-oriented data: text, gateway logs, orders, friend lists and file trees."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
