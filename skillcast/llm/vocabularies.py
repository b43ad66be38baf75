"""Reading tokenizer files once, on the driver, for use in every task."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

BYTE_BPE = "byte_bpe_50k.json"


def default_path(name: str = BYTE_BPE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str) -> Broadcast:
    """The file's bytes, sent to each executor once; a vocabulary has a few MB whatever the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
