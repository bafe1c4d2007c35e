"""ETL and table synchronisation on PySpark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles
I/O, ``jobs`` and ``streaming`` run end-to-end pipelines, and ``plans`` binds them to named tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
