"""Cut a plan at a result that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import shared_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that a lost executor loses none of them."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()
