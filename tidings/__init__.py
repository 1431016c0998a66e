"""tidings: Spark-native ingest and analytics for the posts news outlets publish on social media.

The package turns landed JSON-lines posts into a typed, cleaned and entity-annotated
``headlines`` fact table, keeps that table free of repeated ids across ingest cycles, and
answers reporting questions over it joined to the ``outlets`` dimension.

Layout:

* ``sources``    readers for landed posts, stored tables and channel CSV files
* ``functions``  Column -> Column helpers (text cleaning, time, export formats)
* ``operators``  DataFrame -> DataFrame building blocks (cursors, entities, quality, writes)
* ``plans``      whole reports and ingest cycles composed from operators
* ``streaming``  Structured Streaming versions of ingest and the counts
* ``jobs``       one ``(spark, root)`` entry point per job, reading the tables below ``root``
"""

__version__ = "0.1.0"
