"""Spark jobs for versioned datasets: manifests, RDF stores, bulk loads, snapshots and transfers."""

__version__ = "0.1.0"
