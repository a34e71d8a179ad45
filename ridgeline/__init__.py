"""ridgeline: DataFrame jobs for social, text, sensor, image, audio and booking data on Spark.

Every job takes and returns Spark DataFrames. The ``plans`` package holds one
function per end-to-end job with the signature ``(spark, base_dir)`` that reads
the named Parquet tables under ``base_dir`` and returns the result DataFrame.
"""

__version__ = "0.1.0"
