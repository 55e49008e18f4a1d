"""Operators that prepare web text for training language models, one module per operator.

Functions of these modules travel to the executors with the tasks that call them, so a
cluster needs the Python packages that they import, but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
