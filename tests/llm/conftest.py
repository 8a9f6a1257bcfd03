import os

import pytest
from pyspark.sql import functions as F

from folioflow.llm.tokens import text_encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return text_encoder(spark)


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, or (doc_id, text, source)."""

    def make(rows, sources=True):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        return spark.createDataFrame(full, schema).withColumn("value", F.lit("kept as it is"))

    return make
