"""Helpers for inspecting Spark physical plans."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_shuffles(frame: DataFrame) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_physical_plan(frame)))


def shuffled_columns(frame: DataFrame) -> set[str]:
    mode = (
        frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        frame._jdf.queryExecution().explainString(mode),
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def watching_actions(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``watch`` on every DataFrame written or collected, since a job's final plan may be just a file scan."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(frame: DataFrame):
            watch(frame)
            return action(frame)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(wrap_action(ClassicDataFrame.write.fget)),
        )
        for name in ("collect", "toArrow"):
            patch.setattr(
                ClassicDataFrame, name, wrap_action(getattr(ClassicDataFrame, name))
            )
        yield


@contextmanager
def recorded_plans() -> Iterator[list[DataFrame]]:
    frames = []
    with watching_actions(frames.append):
        yield frames


def assert_scalable(frame: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop joins, row-at-a-time Python UDFs or single-partition windows."""
    plan = get_physical_plan(frame)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
