"""Title keys for duplicate-title detection (vectorised pandas UDF).

Spark has no NFKC normalisation or Unicode case folding built in, so the key is
computed in Python over Arrow batches: NFKC, case-fold, collapse runs of white
space to one space, trim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.functions import workers

_title_key = pandas_udf(workers.title_keys, T.StringType())


def title_key(c: Column) -> Column:
    """NFKC-normalised, case-folded, white-space-collapsed and trimmed title."""
    return _title_key(c)
