"""textpulse: Spark jobs for short social posts, case-count feeds and sentiment models.

The package is organised by the kind of building block:

- ``functions``  Column -> Column expressions (text decoding, keyword tagging, casts).
- ``sources``    explicit schemas, table readers, JSON feed parsing, CSV sinks.
- ``operators``  DataFrame -> DataFrame steps (capture, cleaning, terms, case reports).
- ``models``     TF-IDF features, candidate classifiers, cross-validation, metrics.
- ``streaming``  Structured Streaming jobs with checkpoints and file sinks.
- ``plans``      end-to-end jobs ``job(spark, data_dir) -> DataFrame`` over the tables.
"""

__version__ = "0.1.0"
