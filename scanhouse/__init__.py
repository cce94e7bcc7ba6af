"""Load parcel scans from JSON Lines into a star schema and build reports with Apache Spark."""

__version__ = "0.1.0"
