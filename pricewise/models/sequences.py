"""An encoder that turns texts into sequences of word ranks, fitted once and saved.

Two rankings matter: the first decides which words are kept (neither the most
common nor the rarest), the second numbers the kept words.  Both come from the
texts the encoder is fitted on, so encoding new texts never changes the
numbers of others.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession

from pricewise.operators.text import encode_sequences, keep_rank_band, vocabulary
from pricewise.session import cut_lineage


class _SequenceParams(HasInputCol, HasOutputCol):
    keyCols = Param(Params._dummy(), "keyCols", "columns that identify a text; ties go to the first text in their reverse order",
                    TypeConverters.toListString)
    lowRank = Param(Params._dummy(), "lowRank", "first rank that is kept", TypeConverters.toInt)
    highRank = Param(Params._dummy(), "highRank", "last rank that is kept", TypeConverters.toInt)
    length = Param(Params._dummy(), "length", "length of every sequence", TypeConverters.toInt)

    def _set_defaults(self) -> None:
        self._setDefault(inputCol="text", outputCol="token_ids", keyCols=["sell_id", "sample"], lowRank=100, highRank=5000, length=256)

    def _kept(self, texts: DataFrame, ranks: DataFrame) -> DataFrame:
        return keep_rank_band(texts, self.getInputCol(), ranks, self.getOrDefault("lowRank"), self.getOrDefault("highRank"),
                              self.getOrDefault("keyCols"))


class SequenceEncoder(Estimator, _SequenceParams, DefaultParamsReadable, DefaultParamsWritable):
    """Ranks the words of the texts it is fitted on."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, keyCols=None, lowRank=None, highRank=None, length=None):
        super().__init__()
        self._set_defaults()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SequenceEncoderModel:
        text, order = self.getInputCol(), list(reversed(self.getOrDefault("keyCols")))
        texts = dataset.select(*order, text)
        # At most as many words as the last kept rank.
        ranks = cut_lineage(vocabulary(texts, text, order, top=self.getOrDefault("highRank")))
        return self._copyValues(SequenceEncoderModel(ranks, vocabulary(self._kept(texts, ranks), text, order)))


class SequenceEncoderModel(Model, _SequenceParams, MLReadable, MLWritable):
    """``ranks`` decides which words stay, ``vocabulary`` numbers them; both have ``token, count, rank``."""

    def __init__(self, ranks: DataFrame, vocabulary: DataFrame):
        super().__init__()
        self._set_defaults()
        self.ranks, self.vocabulary = ranks, vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Adds the sequence of each text: the last ``length`` ranks, after zeros where there are fewer.

        A null text, or one without a known word, has only zeros.
        """
        keys, output = self.getOrDefault("keyCols"), self.getOutputCol()
        kept = self._kept(dataset.select(*keys, self.getInputCol()), self.ranks)
        # A kept word is in the band or has no rank of its own, so the vocabulary stays small enough to look up.
        coded = encode_sequences(kept, self.getInputCol(), self.vocabulary, self.getOrDefault("length"), keys=keys)
        return dataset.join(coded.withColumnRenamed("token_ids", output), keys)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: SequenceEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.ranks.write.parquet(f"{path}/ranks")
        self.model.vocabulary.write.parquet(f"{path}/vocabulary")


class _ModelReader(MLReader):
    def load(self, path: str) -> SequenceEncoderModel:
        spark: SparkSession = self.sparkSession
        model = SequenceEncoderModel(spark.read.parquet(f"{path}/ranks"), spark.read.parquet(f"{path}/vocabulary"))
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
