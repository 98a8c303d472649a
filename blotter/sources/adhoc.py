"""Ad hoc SQL queries over named tables, with a timeout."""

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from blotter.scratch import checkpoint

DEFAULT_WAIT_SECONDS = 600.0


def run_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
) -> DataFrame:
    """Run a query and return its checkpointed result, or cancel it and raise TimeoutError after `wait_seconds`.

    The tables are exposed as CTEs scoped to this query. The query is wrapped in parentheses, so Spark rejects
    any non-query statement, such as one that would drop or overwrite data.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    result_df = spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)
    sc = spark.sparkContext
    job_tag = f"query-{uuid.uuid4().hex}"

    @inheritable_thread_target(spark)
    def execute_query() -> DataFrame:
        sc.addJobTag(job_tag)
        sc.setInterruptOnCancel(True)
        return checkpoint(result_df)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(copy_context().run, execute_query)
        if wait([future], wait_seconds).done:
            return future.result()
        # Keep cancelling: a query runs as a series of jobs, and a cancellation sent between two jobs is lost.
        while not wait([future], 0.1).done:
            sc.cancelJobsWithTag(job_tag)
    raise TimeoutError(f"the query did not finish within {wait_seconds:g} seconds")
