"""Readers and writers: warehouse tables, stored objects, message topics and sinks."""
