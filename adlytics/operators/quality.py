"""Splitting parsed rows into accepted rows and a quarantine, in one pass.

``write_with_quarantine`` writes every parsed row once, partitioned by an
``accepted`` flag, and counts both sides with ``DataFrame.observe`` during the
same write.  The accepted and rejected tables are then read back with partition
pruning, so the raw input is scanned and parsed exactly once however large it
is.  Observed metrics come only from successful task attempts, so retried tasks
do not inflate the counts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ACCEPTED = "accepted"
log = logging.getLogger(__name__)


@dataclass
class QuarantineResult:
    accepted: DataFrame
    rejected: DataFrame
    accepted_rows: int
    rejected_rows: int
    path: str


def write_with_quarantine(
    parsed: DataFrame,
    is_valid: Column,
    accepted_cols: Sequence[str],
    rejected_cols: Sequence[str],
    path: str,
) -> QuarantineResult:
    """Writes accepted and rejected rows below ``path`` and returns both tables."""
    flag = F.coalesce(is_valid, F.lit(False))
    cols = list(dict.fromkeys([*accepted_cols, *rejected_cols]))

    def side(c: str) -> Column:
        # Each side keeps only its own columns; the other side's are NULL.
        if c in accepted_cols and c in rejected_cols:
            return F.col(c)
        return F.when(flag if c in accepted_cols else ~flag, F.col(c)).alias(c)

    tagged = parsed.select(*[side(c) for c in cols], flag.alias(ACCEPTED))
    obs = Observation("quarantine")
    observed = tagged.observe(
        obs,
        F.count_if(F.col(ACCEPTED)).alias("accepted"),
        F.count_if(~F.col(ACCEPTED)).alias("rejected"),
    )
    observed.write.partitionBy(ACCEPTED).mode("errorifexists").parquet(path)
    metrics = obs.get
    log.info("wrote %s accepted and %s rejected rows to %s", metrics.get("accepted"), metrics.get("rejected"), path)
    spark = parsed.sparkSession
    schema = tagged.schema
    table = spark.read.schema(schema).parquet(path)
    return QuarantineResult(
        accepted=table.where(F.col(ACCEPTED)).select(*accepted_cols),
        rejected=table.where(~F.col(ACCEPTED)).select(*rejected_cols),
        accepted_rows=int(metrics.get("accepted", 0) or 0),
        rejected_rows=int(metrics.get("rejected", 0) or 0),
        path=path,
    )
