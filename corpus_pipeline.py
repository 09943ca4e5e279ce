"""Pipeline that turns raw documents into packed training sequences, using the `marquee.llm` subpackage.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from marquee.llm.jaccard import drop_near_duplicates
from marquee.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from marquee.llm.packing import pack_documents
from marquee.llm.pii import mask_personal_data
from marquee.llm.quality_classifier import QualityClassifier
from marquee.llm.queries import PACKING_TOKENIZER, SEQUENCE_LENGTH, SOURCE_WEIGHTS
from marquee.llm.scratch import materialize_to_scratch, workspace
from marquee.llm.vocabulary import resolve_tokenizer_path
from marquee.session import build_session
from marquee.sources.inputs import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fit on their weak labels. Also drops null and zero-word texts."""
    return QualityClassifier.fit(docs).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster. Rows with no words or no id are never clustered."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share, null included. Copies keep their id."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including copies, into chunks with their token ids and positions in the training sequences."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), length=SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace() as materialize:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return materialize_to_scratch(stage(spark, docs, sf_dir), name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
