"""Spark ETL from seller sales files to a star schema: bronze, silver, gold and a quality gate."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
