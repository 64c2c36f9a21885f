"""Named queries: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``
(``dev_ratings``, ``final_ratings``, ``movies``, ``rating_feed``,
``genre_names``).  Each function returns a lazy DataFrame, except the jobs
whose purpose is to store a table (or to bring a stream up to date), which do
that first and return what was stored.  Computed doubles are reported rounded
to six decimals (``report_double``); values read from the tables are returned
as stored.
"""
