"""acuity: intensive-care analytics on Spark.

Turns long tables of charted, laboratory and medication events into first-day
clinical features and the OASIS, SAPS II and SOFA severity scores; turns
free-text notes into TF-IDF vectors and topic mixtures; and trains and
compares mortality models, all as DataFrame plans run by Spark.

Layout:
    sources/    declared schemas, readers, ingest steps and sinks
    functions/  the code book (item codes, bounds, score bands) and column
                expressions built from it
    operators/  reusable building blocks: time-window and as-of joins,
                sessions, pivots, skew-safe ordered windows, exact ROC AUC
    plans/      the feature tables, scores, cohort, text, model and check
                queries, and the batch jobs that chain them
    streaming/  Structured Streaming versions of ingest and first-day features
    queries.py  one (spark, root) function per named query
"""

__version__ = "0.3.0"
