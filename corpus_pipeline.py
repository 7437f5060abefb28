"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, including extra columns of any name.
Every stage processes the full text of each document and returns empty output for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from slotledger.llm.decontamination import drop_contaminated
from slotledger.llm.mixing import TemperatureMix, mix_sources
from slotledger.llm.near_duplicates import drop_near_duplicates
from slotledger.llm.quality import drop_low_quality, fit_to_labels
from slotledger.llm.queries import SHARDS, read_table
from slotledger.llm.sharding import assign_shards, write_shards
from slotledger.llm.tables import pack_columns, unpack_columns
from slotledger.session import build_session
from slotledger.sources.scratch import materialize, workspace

# Downsample large sources and never upsample: duplicates would end up adjacent in the same shard.
DEFAULT_MIX = TemperatureMix(budget=0.8, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or dissimilar to those labelled good.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Texts without words never match, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the `DEFAULT_MIX` word budget, balancing sources as far as it allows.

    A null source is treated as its own source. Texts without words are dropped, and duplicate rows
    are all kept or all dropped.
    """
    packed = pack_columns(
        docs, doc_id=docs["doc_id"], text=docs["text"], source=docs["source"]
    )
    return unpack_columns(mix_sources(packed, DEFAULT_MIX))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any that already exist.

    Identical texts go to the same shard, as do null texts. Each duplicate row gets its own slot.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, writing each result to the shared checkpoint directory.

    Losing an executor therefore reruns only tasks of the current stage. Only the final checkpoint
    is retained.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "inputs", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.inputs), args.output)
