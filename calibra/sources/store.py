"""Results that several jobs share, written once and found again by their input.

A result lies in a folder named by a fingerprint of the files it was made from: their paths,
sizes and times of change. So the next job on the same input reads it, and changed input
gets a result of its own. A result appears only when it is complete: it is written elsewhere
and then renamed, so a broken write or two writers at once do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from calibra.session import fresh_dir, warehouse_dir
from calibra.sources import fs


def fingerprint(df: DataFrame) -> str:
    """A digest of the files that a stored table consists of; no file is opened."""
    files = sorted(f"{path} {size} {changed}" for path, size, changed in fs.file_facts(df.sparkSession, df.inputFiles()))
    if not files:
        raise ValueError("only a table read from files has a fingerprint")
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:32]


def stored(table: DataFrame, name: str, write: Callable[[DataFrame, str], None]) -> str:
    """The folder of result ``name`` for this ``table``, written by ``write`` if it isn't there yet.

    The name stands for the rules by which the result is made: new rules need a new name.
    """
    spark = table.sparkSession
    folder = f"{warehouse_dir(spark)}/{name}/by-input-{fingerprint(table)}"
    if not fs.exists(spark, f"{folder}/_SUCCESS"):
        fresh = fresh_dir(spark, name)
        write(table, fresh)
        fs.rename(spark, fresh, folder)
    return folder
