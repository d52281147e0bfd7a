"""thermoscope: keyed sensor-reading analytics on Spark DataFrames and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame (composable with
``df.transform``).  The ``plans`` package binds operators to concrete tables.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: when Spark ships Python work
# (caller functions, grouped state, pandas UDFs), its functions and classes
# travel by value instead of as an import by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
