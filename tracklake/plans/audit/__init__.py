"""Audits that reconcile data across pipeline stages."""
