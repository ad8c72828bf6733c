"""Match approver decisions, which identify only a market and a subject, to approval requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.functions.values import add_duration, to_utc_date

RETRAINING_SUBJECT = "retraining"
VERSION_SUBJECT = "version"


def join_first_decision(
    requests: DataFrame, timestamp_column: str, decisions: DataFrame, subject: str
) -> DataFrame:
    """As-of join each request to its market's first decision at or after `timestamp_column`.

    Adds `decided_at`, `decision_id` and `approved`. Each request joins only to same-day decisions and the
    earliest decision after that day, which limits join fan-out however many decisions a market accumulates.
    """
    valid_decisions = decisions.filter(
        (F.col("subject") == subject) & F.col("approved").isNotNull()
    ).select(
        "market_id",
        to_utc_date("decided_at").alias("day"),
        F.struct("decided_at", "decision_id", "approved").alias("answer"),
    )
    request_keys = requests.select("market_id", timestamp_column).distinct()
    dated_requests = request_keys.withColumn("day", to_utc_date(timestamp_column))
    daily_groups = valid_decisions.unionByName(
        dated_requests.drop(timestamp_column), allowMissingColumns=True
    ).groupBy("market_id", "day")
    later_days_window = (
        Window.partitionBy("market_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_decisions = daily_groups.agg(F.min("answer").alias("answer")).withColumn(
        "answer", F.min("answer").over(later_days_window)
    )
    candidates = dated_requests.join(
        valid_decisions.union(next_decisions), ["market_id", "day"]
    )
    eligible = candidates.filter(F.col("answer.decided_at") >= F.col(timestamp_column))
    first_decisions = eligible.groupBy(*request_keys.columns).agg(
        F.min("answer").alias("answer")
    )
    return requests.join(first_decisions, request_keys.columns, "left").select(
        *requests.drop("decided_at", "decision_id").columns, "answer.*"
    )


def resolve_request_outcomes(
    requests: DataFrame, decisions: DataFrame, timeout: timedelta
) -> DataFrame:
    """Add each request's `status` (approved, rejected or expired), `decision_id` and `closed_at`."""
    deadline = add_duration("requested_at", timeout)
    is_before_deadline = F.col("decided_at") < deadline
    status = (
        F.when(is_before_deadline & F.col("approved"), "approved")
        .when(is_before_deadline, "rejected")
        .otherwise("expired")
    )
    return join_first_decision(
        requests, "requested_at", decisions, RETRAINING_SUBJECT
    ).select(
        *requests.columns,
        status.alias("status"),
        F.when(is_before_deadline, F.col("decision_id")).alias("decision_id"),
        F.least("decided_at", deadline).alias("closed_at"),
    )


def find_unused_decisions(
    decisions: DataFrame, subject: str, used_decisions: DataFrame
) -> DataFrame:
    """Return the decisions on `subject` or an unknown subject that are not in `used_decisions`, with a `reason`."""
    is_known_subject = F.coalesce(
        F.col("subject").isin(RETRAINING_SUBJECT, VERSION_SUBJECT), F.lit(False)
    )
    reason = F.when(~is_known_subject, "invalid_subject").when(
        F.col("approved").isNull(), "no_answer"
    )
    candidates = decisions.filter(
        ~is_known_subject | (F.col("subject") == subject)
    ).distinct()
    return candidates.join(used_decisions, "decision_id", "left_anti").withColumn(
        "reason", reason.otherwise("nothing_waiting")
    )
