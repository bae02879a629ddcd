"""Results that are worked out once and kept while their inputs stay the same.

A result lies in a folder named by a fingerprint of its input files and of the
library's code.  It counts only once everything in it is written, so a run that
stops half-way leaves nothing behind that later runs would read, and a run that
finds a finished result goes on from there.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession, functions as F

from wattgrid.session import shared_root

#: Parts of the library that results depend on.
CODE = ("functions", "operators", "plans", "sources", "schemas.py")


@lru_cache(maxsize=8)
def _code_digest(code: tuple[str | Path, ...]) -> str:
    root, digest = Path(__file__).parents[1], hashlib.sha256()
    for part in code:
        for file in sorted((root / part).rglob("*.py")) or [root / part]:
            digest.update(file.read_bytes())
    return digest.hexdigest()


def fingerprint(spark: SparkSession, paths: list[str], code: tuple[str | Path, ...] = CODE) -> str:
    """A digest of the names, sizes and modification times of all files under ``paths``, and of the code."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    file = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum("length"), F.bit_xor(file), F.sum(F.shiftright(file, 24))).first()
    return hashlib.sha256(f"{_code_digest(code)} {tuple(found)}".encode()).hexdigest()[:20]


def published(spark: SparkSession, name: str, paths: list[str], write: Callable[[str], None],
              code: tuple[str | Path, ...] = CODE) -> str:
    """The folder that holds result ``name`` of the input files, written by ``write(folder)`` if there is none yet.

    ``code`` lists the parts of the library, or other files, that the result depends on.
    """
    base = f"{shared_root(spark)}/published/{name}-{fingerprint(spark, paths, code)}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    store = hadoop.Path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = store.globStatus(hadoop.Path(f"{base}/*.done"))
    if done:
        return f"{base}/{min(str(d.getPath().getName()) for d in done).removesuffix('.done')}"
    run = uuid.uuid4().hex[:12]
    write(f"{base}/{run}")
    store.create(hadoop.Path(f"{base}/{run}.done"), False).close()
    return f"{base}/{run}"
