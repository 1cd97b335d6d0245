"""Composed jobs: snapshot store, audit log, ingest, marts, publish, refresh, reports."""
