"""vereda: Bronze, Silver and Gold layers for payment records and their reviews, on Spark.

The package is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions (``functions``, ``operators``), readers and writers (``sources``),
layer jobs that compose them (``plans``) and Structured Streaming jobs
(``streaming``).  Importing it has no side effects and starts no session.
"""

__version__ = "0.1.0"
