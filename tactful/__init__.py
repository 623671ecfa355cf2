"""tactful: a Spark-native toolkit for classifying and moderating user questions.

The package turns labelled questions, uploaded label files, a submission log and
a question store into training sets, text features, logistic-regression models,
evaluation curves and moderation reports.  Everything runs as Spark DataFrame,
MLlib and Structured Streaming jobs, so the same code serves a laptop and a
cluster.

Layout:

* ``sources``   - declared schemas and readers/writers for the tables.
* ``functions`` - column expressions: keyed hashing, tokens, payload parsing.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``ml``        - persistable pipeline stages and training flows.
* ``plans``     - ready-made jobs of the form ``job(spark, root) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
