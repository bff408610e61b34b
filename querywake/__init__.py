"""Search-log analytics on PySpark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, ``sources``
reads and writes tables, ``plans`` and ``streaming`` contain the batch and streaming jobs, ``models`` trains
models on the log, and ``catalog`` runs any of them by name against a directory of tables.
"""

from querywake.session import build_session
from querywake.sources.inputs import Tables, catalog_tables, read_tables
from querywake.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session", "catalog_tables", "read_tables"]
