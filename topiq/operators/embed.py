"""Chunk embeddings by batched model inference, with an in-box default model.

A caller's model is given as a factory returning ``predict(texts: np.ndarray)
-> np.ndarray``; it is loaded once per Python worker and fed Arrow batches by
``predict_batch_udf``.  Without one, the in-box model is a distributed
hashed tf-idf: word terms hashed into ``dim`` buckets (``HashingTF``), weighted
by inverse document frequency fitted over all chunks (``IDF``) and scaled to
unit length (``Normalizer``), all JVM-side MLlib stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.functions.text import word_terms
from topiq.operators.assignments import KEY


def embed_contents(contents: DataFrame, model_factory: Callable | None = None,
                   dim: int = 256, batch_size: int = 1024) -> DataFrame:
    """One embedding (array<float>) per content chunk."""
    base = contents.select("project_id", *KEY, "content")
    if model_factory is not None:
        from pyspark.ml.functions import predict_batch_udf
        from pyspark.sql.types import ArrayType, FloatType

        udf = predict_batch_udf(model_factory, return_type=ArrayType(FloatType()),
                                batch_size=batch_size)
        return base.select("project_id", *KEY, udf(F.col("content")).alias("embedding"))

    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    docs = base.withColumn("terms", word_terms(F.col("content"), 2))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=dim),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="unit", p=2.0),
    ])
    out = pipe.fit(docs).transform(docs)
    return out.select("project_id", *KEY,
                      vector_to_array("unit", "float32").alias("embedding"))
