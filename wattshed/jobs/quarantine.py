"""Validate a batch of messages and quarantine those that ingestion would reject, for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from wattshed.operators.messages import (
    METER_TOPIC,
    filter_topic,
    rejected_messages,
    validate_messages,
)
from wattshed.schemas import REJECTED_MESSAGE
from wattshed.sources.storage import materialize, scratch_folder, shared_folder
from wattshed.sources.tables import ChunkedTable, WriteStep


def quarantine_rejects(
    messages_df: DataFrame,
    quarantine: ChunkedTable,
    step: WriteStep,
    topic: str = METER_TOPIC,
) -> dict[str, int]:
    """Append rejected messages to ``quarantine`` and return message counts by outcome.

    An outcome is either ``accepted`` or a rejection reason. Nothing is written unless the counts
    reconcile with the total number of messages on the topic.
    """
    topic_df = filter_topic(messages_df, topic)
    with scratch_folder(shared_folder(quarantine.spark)) as scratch:
        validated_df = validate_messages(topic_df).select(*REJECTED_MESSAGE.names)
        validated_df = materialize(validated_df, scratch / "verdicts")
        outcome_counts = dict(
            validated_df.groupBy(coalesce("reason", lit("accepted"))).count().collect()
        )
        if sum(outcome_counts.values()) != (n_messages := topic_df.count()):
            raise RuntimeError(
                f"the outcomes {outcome_counts} do not add up to {n_messages} messages"
            )
        quarantine.append(rejected_messages(validated_df), step)
    return outcome_counts
