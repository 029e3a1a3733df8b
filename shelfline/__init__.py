"""shelfline: Spark jobs for a book-ratings data lake.

Delivered books, users and ratings are checked and cleaned into a processed zone,
bulk-loaded into staging and upserted into a versioned warehouse; reports, audits,
replays, streams and models run over the same snapshot tables. Every job has the
form ``job(spark, tables_dir) -> DataFrame``; :mod:`shelfline.jobs` lists them and
``python -m shelfline`` runs one by name.
"""

__version__ = "0.1.0"
