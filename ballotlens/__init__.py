"""Campaign-spending reports and election-outcome studies on Apache Spark."""

__version__ = "0.1.0"
