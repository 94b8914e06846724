"""The ten dashboard views, view publishing, and aggregates for filters and drill-downs."""
