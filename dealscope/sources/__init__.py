"""Readers: feeds, dimensions, versioned snapshots, the power change log and
archived files."""
