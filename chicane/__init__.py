"""Motor-racing analytics on Apache Spark: from landed CSV files to a warehouse, reports and features."""

__version__ = "0.1.0"
