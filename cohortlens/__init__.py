"""cohortlens: binary-outcome cohort analytics as Spark jobs.

The library turns delivered patient records into a current cohort, cleans it,
tests which features go with the outcome, prepares model inputs, trains and
evaluates class-weighted classifiers and explains their scores.  Every
operator takes and returns Spark DataFrames; only small parameter tables and
aggregates ever reach the Spark driver.
"""

from cohortlens.spec import STROKE, CohortSpec

__all__ = ["CohortSpec", "STROKE"]
