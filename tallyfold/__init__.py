"""Census time series on Spark, harmonized across code, schema and boundary changes."""

__version__ = "0.1.0"
