"""Jobs: operators composed over a data folder. Each ``(spark, data_dir)``
function reads the folder's tables by name (``<data_dir>/<name>.parquet``)
and returns the job's result as a DataFrame."""
