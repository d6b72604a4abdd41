"""Making Python packages importable on executors.

Pandas UDFs and ``mapInPandas`` functions run in executor Python workers,
which import the modules those functions live in. ``ship_package`` zips an
importable package and adds it to the session with ``addPyFile`` (the
programmatic form of ``--py-files``), once per SparkContext.
"""

from __future__ import annotations

import importlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, name: str = "ledgerline") -> None:
    """Zip package ``name`` and add it to ``spark``'s Python path on executors."""
    sc = spark.sparkContext
    key = (sc.applicationId, name)
    if key in _SHIPPED:
        return
    package = importlib.import_module(name)
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
