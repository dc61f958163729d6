"""Pipelines that combine several jobs or reports: load, close, replay, refresh, publish and the SQL catalog."""
