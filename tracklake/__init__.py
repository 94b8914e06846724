"""Playlist ingestion, analytics and popularity modelling on Apache Spark."""
