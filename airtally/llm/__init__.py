"""Operators that turn documents and web pages into training data for language models.

Nothing else in the library imports this subpackage. Its entry points are in ``queries``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
