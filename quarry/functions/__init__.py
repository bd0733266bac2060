"""Column expressions shared by the operators.

Executor-side Python lives in :mod:`quarry.functions.workers` and
:mod:`quarry.functions.html_anchors`; both are registered to be pickled by
value, so Python workers can run them without importing this package.
"""

from pyspark import cloudpickle

from quarry.functions import html_anchors, workers

cloudpickle.register_pickle_by_value(workers)
cloudpickle.register_pickle_by_value(html_anchors)
