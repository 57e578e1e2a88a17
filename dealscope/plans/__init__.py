"""Named reports, each a short composition of operators over feed DataFrames."""
