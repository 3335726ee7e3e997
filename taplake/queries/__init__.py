"""Named queries that expose each job and report as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables defined in ``taplake.sources.tables``. Queries that write
data use a new lake under the session's checkpoint directory and return the result read back
from it.

Queries with an exact expected result are followed by a ``..._SQL`` constant: a reference
implementation in plain DuckDB SQL that is not designed to scale. The tests compare the two.
"""
