"""DuckDB statements that state what reports return, kept beside the plans
as ``<report>.sql`` files. Views carry the feed names (deals,
power_samples, ...). Tests run each statement and compare."""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
