"""Month-end profitability analysis for a portfolio of online shops, on Apache Spark."""

__version__ = "0.1.0"
