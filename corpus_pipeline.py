"""Turn raw documents into a training set.

Each stage takes a session, the documents that the stage before kept, and the
folder of stored tables, and returns the documents that go on.  ``run`` applies
all stages and writes each result to the shared checkpoint folder, so that a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replisync.llm.decontaminate import decontaminate
from replisync.llm.frames import keeping, stored
from replisync.llm.jobs import SHARDS, toxicity_network
from replisync.llm.minhash import near_duplicates
from replisync.llm.mixing import mix_sources
from replisync.llm.sharding import shard_documents
from replisync.llm.toxicity import score_toxicity
from replisync.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network scores below 0.5."""
    network = toxicity_network(spark, sf_dir)
    return keeping(docs, ["score"], lambda rows: score_toxicity(rows, network).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keeping(docs, ["n_shingles", "component_id", "kept"], lambda rows: near_duplicates(rows, 80).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return keeping(docs, ["copy"], lambda rows: mix_sources(rows, temperature=2.0))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``; every shard holds the same mixture."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

