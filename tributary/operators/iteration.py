"""Delta iteration: grow a keyed solution set until the work set is empty.

Each round the step function turns the current work set (and solution set)
into rows that are upserted into the solution set by key, and the next work
set. The solution set is a log of such deltas: a round writes its delta, and
deltas are merged only with others of about their size, so a row is rewritten
a few times however many rounds there are. Every delta is a reliable checkpoint
in the session's checkpoint folder, so a lost executor recomputes at most one
round. Only row counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


class DeltaLog:
    """A keyed table as a list of checkpointed runs, the latest last; a later row replaces earlier ones of its key."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys, self.columns = list(keys), rows.columns
        self.runs: list[tuple[DataFrame, int]] = []
        self.append(rows)

    def append(self, delta: DataFrame) -> int:
        """Add the rows of ``delta`` and return how many there are."""
        delta = delta.select(*self.columns).checkpoint(eager=True)
        added = delta.count()
        if added or not self.runs:
            self.runs.append((delta, added))
        while len(self.runs) > 1 and self.runs[-2][1] < 2 * self.runs[-1][1]:
            merged = self._latest(self.runs[-2:]).checkpoint(eager=True)
            self.runs[-2:] = [(merged, merged.count())]
        return added

    def current(self) -> DataFrame:
        """One row per key."""
        return self._latest(self.runs)

    def _latest(self, runs: list[tuple[DataFrame, int]]) -> DataFrame:
        rows = None
        for at, (run, _) in enumerate(runs):
            part = run.withColumn("_run", F.lit(at))
            rows = part if rows is None else rows.unionByName(part)
        rest = [c for c in self.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(F.lit(0).alias("_"), *rest), "_run").alias("_row"))
        return latest.select(*[c if c in self.keys else F.col("_row")[c].alias(c) for c in self.columns])


def iterate_delta(
    solution: DataFrame,
    workset: DataFrame,
    keys: Sequence[str],
    step: Callable[[DataFrame, DataFrame, int], DataFrame | tuple[DataFrame, DataFrame]],
    max_rounds: int | None = None,
) -> DataFrame:
    """Run ``step(workset, solution, round)`` until the work set is empty and
    return the final solution set, one row per key.

    The step returns the delta to upsert, which is also the next work set, or
    a pair of delta and next work set. ``max_rounds`` stops earlier, for
    computations that are defined by a number of rounds.
    """
    checkpoint_root(solution.sparkSession)
    log = DeltaLog(solution, keys)
    work = workset.checkpoint(eager=True)
    waiting, round_no = not work.isEmpty(), 0
    while waiting and (max_rounds is None or round_no < max_rounds):
        round_no += 1
        result = step(work, log.current(), round_no)
        delta, following = result if isinstance(result, tuple) else (result, None)
        delta = delta.checkpoint(eager=True)
        added = log.append(delta)
        if following is None:
            work, waiting = delta, added > 0
        else:
            work = following.checkpoint(eager=True)
            waiting = not work.isEmpty()
    return log.current()
