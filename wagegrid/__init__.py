"""wagegrid: PySpark jobs for pay rates, timesheets, project bonuses and payroll.

The package is organised as:

* ``policy``      -- the business constants and the choice between the rules as
                     coded and the rules as stated in the requirements.
* ``functions``   -- reusable column expressions (id normalisation, integer
                     division, salary pricing, name keys).
* ``sources``     -- table schemas, readers and writers.
* ``operators``   -- pure DataFrame -> DataFrame transformations.
* ``plans``       -- query and job entry points taking ``(spark, tables_dir)``.
* ``streaming``   -- Structured Streaming versions of the ingest and rate jobs.
"""

from wagegrid.policy import CODED, STATED, Policy

__all__ = ["CODED", "STATED", "Policy"]
