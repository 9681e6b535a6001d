"""Ready-to-run jobs.

Each takes a SparkSession and a data directory (see ``tieout.sources.tables``) and returns a DataFrame. Jobs
that write output also take ``output_dir``. If it is omitted, they write to a scratch directory in
shared storage that exists for the lifetime of the application.
"""
