"""spikewatch: anomalous readings in publishers' messages, found with Spark.

Decode JSON messages from topics, add each message's median, mean, standard
deviation and median-absolute-deviation outliers, store the results, and answer
the read API's questions, in batch or in Structured Streaming.
See ``spikewatch.operators`` for the transforms and ``spikewatch.plans.jobs``
for ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
