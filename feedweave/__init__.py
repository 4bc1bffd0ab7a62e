"""feedweave: social-feed analytics and recommendations on Apache Spark.

Interaction events arrive on a message topic, are parsed into an event log,
counted in sliding windows, turned into implicit-feedback ratings for an ALS
recommender, filtered and sampled per user by interest tags, and assembled into a
nine-card feed page for every member.  Every step is a DataFrame operator that
runs the same way on a laptop and on a large cluster.

Layout:
  functions/  column expressions (JSON payloads, text rules, ratings, hashing)
  operators/  DataFrame -> DataFrame steps, shared by batch and streaming
  sources/    table readers, the topic reader/publisher and the file sinks
  streaming/  Structured Streaming jobs (ingest, window counts, ratings)
  plans/      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
