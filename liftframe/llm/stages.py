"""Run the stages of a corpus pipeline with checkpoints so that an interrupted run can resume.

Each attempt at a stage writes a new table. A marker file naming the table is created once the write
completes, so partial output is never read and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import union_all
from liftframe.sources.files import SharedPath

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_checkpointed_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    data_dir: str,
    checkpoint_dir: str,
    version: str = "",
) -> dict[str, DataFrame]:
    """Run the stages in order, checkpoint each output, and return the outputs by stage name.

    A checkpoint is reused if ``version`` and the stage names up to and including that stage are
    unchanged. Change ``version`` whenever the input or configuration changes.
    """
    spark = docs.sparkSession
    outputs = {}
    lineage_hash = sha256(version.encode())
    for name, stage in stages:
        lineage_hash.update(f"\n{name}".encode())
        success_marker = SharedPath(
            spark, f"{checkpoint_dir}/_finished/{name}-{lineage_hash.hexdigest()[:16]}"
        )
        if not success_marker.exists():
            table_name = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(f"{checkpoint_dir}/{table_name}")
            success_marker.create_text(table_name)
        path = f"{checkpoint_dir}/{success_marker.read_text()}"
        logger.info("The result of %s is in %s", name, path)
        docs = outputs[name] = spark.read.parquet(path)
    return outputs


def count_documents_by_stage(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of ``documents`` after each ``stage``, ordered by ``stage_no``."""
    count_dfs = [
        df.agg(
            *alias_columns(
                stage_no=F.lit(stage_no), stage=F.lit(name), documents=F.count("*")
            )
        )
        for stage_no, (name, df) in enumerate(outputs.items(), start=1)
    ]
    return union_all(count_dfs).orderBy("stage_no")
