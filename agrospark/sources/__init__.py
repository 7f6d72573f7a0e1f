"""Readers and writers: project tables, landed payloads, CSV folders, tree dumps, model bundles."""
