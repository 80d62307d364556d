"""Written outputs of jobs that also return their rows."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from incidentlab.session import drop_on_exit, scratch_dir

log = logging.getLogger("incidentlab")


def deliver(spark: SparkSession, name: str, write: Callable[[str], object]) -> str:
    """Let a job write into a new folder under the shared folder and return the folder.

    Figures that ``write`` returns (rows, rejects, accuracy) are logged. The
    folder is removed when the application ends; jobs that should keep their
    outputs are given a folder of their own through the ``run_*`` functions.
    """
    folder = scratch_dir(spark, name)
    figures = write(folder)
    drop_on_exit(spark, folder)
    if figures is not None:
        log.info("%s: %s", name, figures)
    return folder
