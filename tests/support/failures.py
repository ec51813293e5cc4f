"""Inject task failures to simulate executor loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
