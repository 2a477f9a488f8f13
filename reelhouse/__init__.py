"""reelhouse: a PySpark lakehouse for film-catalog data.

Raw catalog documents (films, credits, genre lists, listing pages) become typed,
deduplicated silver tables; silver feeds gold aggregates, a collaboration graph and a
star-schema warehouse built by key merges; quality checks, catalog search, entity
profiles and dashboard analytics read the warehouse.  Every job is a DataFrame plan
that Spark optimises and runs; Python only wires the plans together.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions that run in Python workers (the NFKD helper, file writers, fetchers) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
