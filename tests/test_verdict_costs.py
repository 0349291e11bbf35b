"""Test how many rows are shuffled to recompute the latest votes, using synthetic chat events."""

from askfolio.sources.datasets import stream_dataset
from askfolio.streaming import chat
from askfolio.streaming.batches import Schedule
from tests.test_stream_costs import made_up


def test_recomputation_excludes_messages_without_votes(
    spark, folder, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    original_current_verdicts = chat.current_verdicts
    input_row_counts = []

    def spy_current_verdicts(events):
        input_row_counts.append(events.count())
        return original_current_verdicts(events)

    monkeypatch.setattr(chat, "current_verdicts", spy_current_verdicts)
    unvoted_df = made_up(spark, "chat_events", 10, 200).filter("kind = 'message'")
    made_up(spark, "chat_events", 0, 10).union(unvoted_df).write.parquet(
        f"{folder}/inbox"
    )
    latest_votes = chat.Verdicts(spark, f"{folder}/tables")
    events_df = stream_dataset(spark, f"{folder}/inbox", "chat_events")
    latest_votes.follow(events_df, Schedule(f"{folder}/state")).awaitTermination()
    assert input_row_counts == [10] and latest_votes.read().count() == 5
