"""tessera: Spark-native analytics for rating files, text corpora and social-post streams.

The package is a set of ``DataFrame -> DataFrame`` operators built from Spark's
built-in expressions, plus whole jobs that read, compute and write:

- ``tessera.sources``   readers for rating files, text files, manifests and post streams
- ``tessera.functions`` column expressions: tokenizers, sentence splitting, rating parsing
- ``tessera.operators`` word, rating, hashtag, enrichment, sketch and graph operators
- ``tessera.plans``     whole batch jobs (read -> compute -> write, with the job's output rules)
- ``tessera.streaming`` Structured Streaming jobs over the post stream and landing folders
- ``tessera.cli``       ``python -m tessera.cli list|run`` for running reports from a shell
"""

__version__ = "0.1.0"
