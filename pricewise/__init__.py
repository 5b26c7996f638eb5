"""pricewise: Spark jobs for profiling, preparing and valuing used-vehicle listings.

The package turns a labelled and an unlabelled table of listings (table fields,
a free-text description and a photo per listing) into data-quality reports,
encoded feature tables, token sequences, photo features, fitted regressors and
priced submissions.  Every job is a DataFrame plan that Spark partitions and
shuffles; nothing whole passes through the driver.

Layout:

* ``sources``   – reading the listing tables, photo files, zip uploads and CSV output.
* ``functions`` – ``Column -> Column`` builders (parsers, text normalisation, rounding).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (profiling, encoding, text, images).
* ``models``    – fitted valuation models on MLlib.
* ``plans``     – the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` – Structured Streaming ingest and training-log monitoring.
"""

__version__ = "0.1.0"
