"""Readers and writers. Locations are paths or URIs on any filesystem that Spark supports."""
