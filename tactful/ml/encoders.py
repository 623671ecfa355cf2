"""Pluggable sentence encoders run as Arrow-batched inference.

``BatchSentenceEncoder`` turns each document into a fixed-length vector with a
user-supplied encoder, named by import path (``"package.module:factory"``) so a
pipeline holding it can be saved and reloaded.  The factory is called once per
Python worker and returns ``predict(texts: numpy array of str) -> 2-D array``.
Batches travel through Arrow (``predict_batch_udf``), never row by row.

``keyed_hash_encoder`` is such a factory: the keyed-hash token counts of
:func:`tactful.ml.stages.keyed_hash_encoder_stages`, written in Python.  It is
the slow twin of the native stages and exists to plug in and check the API.
"""

from __future__ import annotations

import hashlib
import importlib

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def resolve(path: str):
    """Import ``"package.module:attribute"``."""
    module, _, attr = path.partition(":")
    return getattr(importlib.import_module(module), attr)


class BatchSentenceEncoder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Document text -> ML vector from an encoder factory given by import path."""

    factory = Param(Params._dummy(), "factory", "import path of the encoder factory", typeConverter=TypeConverters.toString)
    dim = Param(Params._dummy(), "dim", "vector size the encoder returns", typeConverter=TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows per inference batch", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "document", outputCol: str = "features", factory: str = "",
                 dim: int = 512, batchSize: int = 1024):
        super().__init__()
        self._setDefault(inputCol="document", outputCol="features", factory="", dim=512, batchSize=1024)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        path = self.getOrDefault(self.factory)

        def make_predict_fn():
            return resolve(path)()

        encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                                   batch_size=self.getOrDefault(self.batchSize))
        text = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(encode(text)))


# Token pattern of tactful.functions.text, for Python's ``regex`` module.
_PY_TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+|[^\p{L}\p{N} \t\n\r\f]"


def keyed_hash_encoder(size: int = 512, seed: int = 0):
    """Factory: texts -> counts of tokens by h(seed, token) mod ``size``."""
    import regex

    pattern = regex.compile(_PY_TOKEN_PATTERN)

    def bucket(token: str) -> int:
        return int(hashlib.md5(f"{seed}:{token}".encode()).hexdigest()[:8], 16) % size

    def predict(texts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), size), dtype=np.float32)
        for i, text in enumerate(texts):
            for token in pattern.findall(text or ""):
                out[i, bucket(token)] += 1.0
        return out

    return predict
