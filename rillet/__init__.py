"""rillet: Spark-native jobs for transaction, trip and text data.

Dirty delimited records become typed tables with explicit fail, drop or
quarantine policies; the typed tables feed filters, rankings and aggregates
(means, exact and approximate medians, hourly totals, word and character
counts, Count-Min Sketch frequencies); the same transforms run over
checkpointed Structured Streaming queries.

Subpackages:

* ``functions`` -- Column-expression building blocks (field splitting, Java
  style trimming and number parsing, tokenizing, timestamp resolution).
* ``sources``   -- readers and writers: line tables, text files, topics.
* ``operators`` -- ``DataFrame -> DataFrame`` operators (ingest, filters,
  aggregates, ordering, joins, sketches, record helpers).
* ``plans``     -- whole batch jobs and the named queries built on them.
* ``streaming`` -- Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
