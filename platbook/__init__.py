"""Build analysis-ready tables from parcel listings and stored property-tax pages with Apache Spark."""

__version__ = "0.1.0"
