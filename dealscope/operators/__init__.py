"""Reusable DataFrame -> DataFrame operators. Each accepts batch input and,
wherever Spark allows it, streaming input."""
