"""feedyard: CSV extract and export jobs on Spark.

Landing CSV objects are read with Spark's CSV reader, matched to columns by each
object's own header, shaped with DataFrame and SQL operations (projection, filters,
caps, counts, grouped averages) and written back as gzip CSV, in batch or as a
stream of arriving objects.
"""

__version__ = "0.1.0"

__all__ = ["Extract", "ExtractResult", "LandingScan", "run_extract", "run_extracts", "run_requests",
           "read_csv", "write_csv"]
