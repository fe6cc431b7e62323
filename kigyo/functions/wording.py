"""Vectors of texts whose cosine similarity tells how much wording the texts share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

#: Numbers in a vector. Chance adds an error of about 1 / sqrt(DIMENSIONS) to a similarity.
DIMENSIONS = 512


def _trigrams(text: str) -> np.ndarray:
    """Each distinct three-character substring as one integer; a shorter text is its own only one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if len(points) < 3:
        points = np.pad(points, (0, 3 - len(points)))
    return np.unique((points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:])


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of integers (the SplitMix64 finalizer)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def wording_vector_of(text: str) -> np.ndarray:
    """The vector of one text: each trigram adds 1 or -1 in one place, both given by its hash; then the length is made 1."""
    hashes = _mixed(_trigrams(text))
    signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    vector = np.bincount((hashes % np.uint64(DIMENSIONS)).astype(np.int64), weights=signs, minlength=DIMENSIONS)
    if not vector.any():  # the few trigrams of a short text can cancel out
        vector[int(hashes[0] % np.uint64(DIMENSIONS))] = 1.0
    return (vector / np.linalg.norm(vector)).astype(np.float32)


@pandas_udf(ArrayType(FloatType()))
def _wording_vectors(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else wording_vector_of(text))


def wording_vector(text: Column) -> Column:
    """A unit vector of ``DIMENSIONS`` numbers for each text; null stays null.

    The cosine similarity of two vectors comes near |A ∩ B| / sqrt(|A| |B|) for
    the texts' sets of trigrams A and B.  A vector depends on its text alone.
    """
    return _wording_vectors(text).cast("array<float>")
