"""apertura: a Spark engine that catalogues scientific and legal documents and reports how open they are.

The raw inputs are CSV-shaped tables (repositories, licences, licence families, extraction rules, law documents,
journal defaults, citation cases) and harvested XML articles.  The jobs turn them into catalogue tables
(``licenses``, ``license_families``, ``xpath_rules``, ``repositories``, ``docs``) and into reports on which licence
applies to each document.

Layout:

* ``sources``    reading raw tables, CSV resources described by a manifest, and harvested XML files
* ``functions``  column expressions and Arrow-batched helpers (XML parsing, XPath over ElementTree)
* ``operators``  DataFrame-to-DataFrame building blocks (resolution joins, rule loading, extraction, upserts)
* ``plans``      whole jobs, each a function of ``(spark, input_folder)`` returning a DataFrame
* ``streaming``  the harvest ingest as a Structured Streaming query
"""

__version__ = "0.1.0"
