"""encore: a Spark-native song recommender and listening-analytics library.

The library turns raw play-count exports, a song catalogue and a stream of listen
messages into dense id dictionaries, collaborative-filtering models, baseline-blended
recommendations and running listening statistics.  Every operator takes and returns
Spark DataFrames; the heavy lifting is left to Catalyst, MLlib and Structured Streaming.

Sub-packages:

* ``encore.sources``   - table, CSV, document-store and topic readers and writers.
* ``encore.functions`` - column expressions: message codecs and number formatting.
* ``encore.operators`` - listens cleaning, dictionaries, statistics, the model,
  baselines, ranking and catalogue joins.
* ``encore.plans``     - end-to-end jobs over a folder of tables.
* ``encore.streaming`` - ingest, scoring, running and windowed statistics, retraining.
"""

__version__ = "0.1.0"
