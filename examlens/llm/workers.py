"""What tasks need on the executors: this package's code and a tokenizer's vocabulary."""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
import zipfile
from pathlib import Path
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors' Python workers this package, once per application."""
    sc: SparkContext = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = Path(__file__).resolve().parent.parent
    target = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{root.name}.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


class Vocabulary(NamedTuple):
    """A tokenizer file's content, read once on the driver and sent along with the tasks.

    Its size is that of the vocabulary (a few MB), whatever the corpus.
    """

    digest: str
    content: bytes


@functools.lru_cache(maxsize=8)
def read_vocabulary(path: str) -> Vocabulary:
    content = Path(path).read_bytes()
    return Vocabulary(hashlib.sha256(content).hexdigest(), content)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
