"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The four filter stages preserve all input
columns, including extra columns with arbitrary names. Null text is treated as empty, text is never
truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import queries
from tableferry.llm.decontamination import Benchmark
from tableferry.llm.exact_dedup import drop_exact_duplicates
from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.support.storage import ScratchSpace, materialize_result
from tableferry.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows independently with a quality classifier trained on the labels in ``sf_dir``."""
    return queries.quality_classifier(spark, sf_dir).keep_good(
        docs, queries.MIN_QUALITY
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id (nulls last) and all texts with no words."""
    return JaccardJoin().drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Rows are checked independently."""
    return Benchmark(queries.load(spark, sf_dir, "benchmark")).drop_contaminated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences. A null source is compatible with any source."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.load(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with ScratchSpace(spark, "corpus_pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
