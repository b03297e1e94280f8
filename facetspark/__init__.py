"""facetspark: a product-catalog engine built on Spark DataFrames.

The package turns nested shop feeds into normalised product, term, link and
custom-field tables, keeps them current with re-runnable batch or streaming
syncs, answers faceted searches (text match, category and attribute filters,
live facet counts, sorting and paging), builds full product records in bulk,
profiles raw feeds and reports integrity problems.

Every public function takes and returns DataFrames (or a small bundle of
them); nothing is collected to the driver.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so UDFs work on
# executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
