"""User SQL over a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_batch(batch: DataFrame, query: str, **params) -> DataFrame:
    """Run Spark SQL that names the batch as ``{batch}``.

    The batch is passed as a DataFrame argument, so the query is planned with
    it (filters and projections reach the batch's scan) and no view leaks into
    the session.
    """
    return batch.sparkSession.sql(query, batch=batch, **params)
