"""skyrank: flight-delay preparation, model fitting and carrier ranking on Spark.

The package turns raw on-time flight rows into a typed, dictionary-encoded
feature table, fits elastic-net models of delay length and delay likelihood
for every carrier in one distributed aggregation, stores the models as an
ordinary table, and ranks carriers for any number of date-and-route requests,
from a table or from a stream.

Layout:

- ``functions``: column expressions (parsing, delay totals, scores).
- ``sources``: readers, writers and scratch locations.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: end-to-end jobs that read a folder of tables and return results.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__all__ = ["config", "schemas"]
