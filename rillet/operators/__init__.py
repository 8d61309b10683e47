"""``DataFrame -> DataFrame`` operators: ingest, aggregates, ordering, joins,
sketches and record helpers. The same operators run on batch and streaming
DataFrames where Spark allows it."""
