"""Making the package importable on executors for the steps that run Python there.

The rate fold and the stateful streams run functions of this package inside
Python workers.  A deployment normally ships the package with
``--py-files``; when it has not, ``ship_package`` zips it once per Spark
application into the session's shared checkpoint folder (through the Hadoop
file system, so any scheme Spark can read works) and adds it with
``addPyFile``, so every executor, including ones started later, can import it.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor of the application (once)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    from wagegrid.sources.store import checkpoint_root

    target = f"{checkpoint_root(spark).rstrip('/')}/_pyfiles/wagegrid-{uuid.uuid4().hex}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
