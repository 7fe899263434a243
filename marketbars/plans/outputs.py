"""Shared writer for job output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.sources.outputs import compute_fingerprint, write_tables


def write_outputs(
    tables: Mapping[str, DataFrame],
    output_dir: str | None,
    job_name: str,
    source_df: DataFrame,
    *job_args: object,
) -> dict[str, DataFrame]:
    """Write the tables to ``output_dir`` or a new checkpoint path, and return the written tables.

    Tables already completed in ``output_dir`` by a run with the same source and arguments are reused.
    """
    if output_dir is None:
        return write_tables(
            tables, new_checkpoint_path(source_df.sparkSession, job_name)
        )
    return write_tables(
        tables, output_dir, compute_fingerprint(source_df, job_name, *job_args)
    )
