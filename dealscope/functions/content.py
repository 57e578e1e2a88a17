"""Whether two JSON texts say the same, but for the rounding of sums.

Sums of doubles differ in their last digits with the order of the rows, and
approximate counts with the order in which sketches merge. So a text is split into
its frame, which must be equal, and its fractions, which must be close.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Relative difference up to which two fractions are equal.
TOLERANCE = 1e-10
#: A JSON number with a fraction or an exponent, and an approximate count.
FRACTION = r'(?<=[:,\[])-?\d+(?:\.\d+(?:E-?\d+)?|E-?\d+)(?=[,}\]])'
APPROXIMATE = r'"approx_\w+":\d+,?'


def fractions(json: str | Column) -> Column:
    return F.regexp_extract_all(json, F.lit(FRACTION), F.lit(0)).cast("array<double>")


def frame(json: str | Column) -> Column:
    return F.regexp_replace(F.regexp_replace(json, APPROXIMATE, ""), FRACTION, "~")


def close(left: str | Column, right: str | Column) -> Column:
    """Whether two lists of fractions differ by rounding only; NULL if either is."""
    return F.forall(F.zip_with(left, right, lambda a, b: F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))),
                    lambda same: same)


def same_content(left: Column, right: Column) -> Column:
    return (frame(left) == frame(right)) & close(fractions(left), fractions(right))
