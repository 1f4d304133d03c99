"""Readers and writers: warehouse tables, stream sources, archives and counter stores."""
