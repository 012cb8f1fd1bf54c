"""Schemas, table readers, CSV and text-file sources and sinks, and the shared work folder."""
