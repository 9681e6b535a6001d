"""Machine learning jobs on the feeds. As in ``tieout.plans``, each takes a SparkSession and a data directory."""
