"""How long requests still take to close, from how they have moved between statuses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Statuses that end a case.
END_STATUSES = ("Closed", "Closed -Incomplete", "Duplicate")


def status_steps(history: DataFrame) -> DataFrame:
    """(status, next_status, steps, days): steps from one version of a request to its next, with their total length.

    Versions are paired by request and version number, whose keys are unique, so that a request with
    many versions is spread over many tasks.
    """
    now = history.filter("valid_to IS NOT NULL").select("request_id", "version_no", F.col("status_desc").alias("status"),
                                                        F.expr("timestampdiff(MICROSECOND, valid_from, valid_to) / 86400000000D").alias("days"))
    following = history.select("request_id", (F.col("version_no") - 1).alias("version_no"), F.col("status_desc").alias("next_status"))
    return now.join(following, ["request_id", "version_no"]).groupBy("status", "next_status").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("days").alias("days"))


def expected_days(steps: list[tuple[str | None, str | None, int, float]], ends: tuple[str, ...] = END_STATUSES) -> list[tuple]:
    """(status, steps, mean_days, expected_days) of every status with steps that doesn't end a case.

    Cases are an absorbing Markov chain: the time from a status is its mean step plus the expected time
    from wherever the step leads. There is none if a case could get to where no end can be reached.
    """
    statuses = sorted({s for a, b, *_ in steps for s in (a, b)} - set(ends), key=lambda s: (s is None, s))
    number = {s: k for k, s in enumerate(statuses)}
    count, days, ended = np.zeros((len(statuses),) * 2), np.zeros(len(statuses)), np.zeros(len(statuses))
    for status, following, n, length in steps:
        if status in number:
            days[number[status]] += length
            if following in number:
                count[number[status], number[following]] += n
            else:
                ended[number[status]] += n
    total = count.sum(axis=1) + ended
    goes_to = count > 0
    can_end = ended > 0
    for _ in statuses:
        can_end |= (goes_to & can_end).any(axis=1)
    lost = ~can_end
    for _ in statuses:
        lost |= (goes_to & lost).any(axis=1)
    mean = days / np.maximum(total, 1)
    left = np.full(len(statuses), np.nan)
    sure = np.flatnonzero(~lost)
    share = count[np.ix_(sure, sure)] / total[sure, None]
    left[sure] = np.linalg.solve(np.eye(len(sure)) - share, mean[sure])
    return [(s, int(total[k]), float(mean[k]), None if lost[k] else float(left[k])) for k, s in enumerate(statuses) if total[k]]


def expected_days_to_close(history: DataFrame) -> DataFrame:
    """Expected days to closure from each status. One row per pair of statuses reaches the session's process."""
    found = expected_days([tuple(r) for r in status_steps(history).collect()])
    return history.sparkSession.createDataFrame(found, "status string, steps long, mean_days double, expected_days double")
