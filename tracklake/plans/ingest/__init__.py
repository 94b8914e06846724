"""Ingestion of fetched playlists into the warehouse: landing, staging and loading."""
