"""cityline: Spark jobs that turn municipal service-request feeds into analysis-ready tables.

The package is organised by role:

* ``sources``   - readers for the raw request table, the lookup tables and the paged JSON feed.
* ``functions`` - column expressions (title-casing, lenient parsing, calendar fields, lookups).
* ``operators`` - DataFrame -> DataFrame steps: cleaning, enrichment, reports, versioning, geo,
  sketches and models.
* ``plans``     - composed batch jobs that read and write datasets and catalog tables.
* ``streaming`` - Structured Streaming jobs over the feed's pages.
"""

__version__ = "0.1.0"
