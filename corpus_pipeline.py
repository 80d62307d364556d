"""Corpus preparation from raw documents to a training mixture.

Each stage gets the documents its predecessor kept and returns documents. The
stages run one after the other; each result is written and read back, so a
stage starts from a table on shared storage and a lost machine never forces
earlier stages to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlab.llm.decontamination import drop_leaks
from incidentlab.llm.language_id import keep_identified
from incidentlab.llm.mixing import mix_sources
from incidentlab.llm.secrets import mask_secrets
from incidentlab.llm.simhash import keep_one_of_each
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

STAGES = [
    ("language ID", keep_identified),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
