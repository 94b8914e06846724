"""Data sources and sinks: input tables, the landing and staging areas, and the warehouse."""
