"""Scratch storage for multi-step jobs whose total shuffle size is several times the corpus size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pubimpact.session import get_unset_settings, using_settings
from pubimpact.sources.folders import Scratch

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StageWriter(Scratch):
    """Scratch storage that cleans up each step's shuffle files as soon as its table is written.

    Otherwise the files remain until the next garbage collection, and the job needs disk space for
    all its steps at once. A value already set in the session config is not overridden.
    """

    def table(self, df: DataFrame) -> DataFrame:
        with using_settings(
            df.sparkSession, get_unset_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF)
        ):
            return super().table(df)
