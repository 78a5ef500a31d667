"""Spark jobs for planning waste-collection routes and keeping a pharmacy's purchasing records."""

__version__ = "0.1.0"
