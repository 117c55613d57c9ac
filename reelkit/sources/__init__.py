"""Readers and writers: table folders, feed pages, legacy CSV payloads, CSV and JSON sinks."""
