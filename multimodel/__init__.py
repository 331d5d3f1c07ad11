"""DataFrame jobs for loading, cleaning, remodelling and querying relational, document and graph data.

Every operator takes DataFrames (or a folder of Parquet tables) and returns DataFrames, so Spark
plans, partitions and shuffles the work. Subpackages:

- ``sources``: table readers with declared schemas, CSV and JSON loaders, and writers.
- ``functions``: column expressions (tokens, name splitting, date parsing, null-safe predicates).
- ``operators``: relational, integrity, change, nesting, graph, text and sketch operators.
- ``plans``: the jobs over the college, app-store, museum and movie-graph tables.
- ``streaming``: incremental ingestion with restartable, versioned table updates.
"""

from multimodel.session import build_session, new_location, shared_folder

__all__ = ["build_session", "new_location", "shared_folder"]
