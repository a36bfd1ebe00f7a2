"""Incremental archiving of the live sources, so that queries and backfills have the complete input."""

from cartlake.datasets import ALL_DATASETS
from cartlake.session import parallel_map
from cartlake.sources.archive import (
    ERASURE_REQUESTS,
    MESSAGES,
    REPAIRS,
    UPLOADS,
    Archive,
    records_table,
    with_archive_names,
)
from cartlake.sources.base import Feed, FileSource, TopicSource
from cartlake.sources.inbox import InboxFolder
from cartlake.storage.files import Folder
from cartlake.streaming.bronze import AppendFlow


def update_archive(
    archive: Archive,
    files: FileSource,
    topic: TopicSource | None = None,
    inbox: InboxFolder | None = None,
) -> dict[str, int]:
    """Append all new records, messages and uploads exactly once, and return the appended row count per table.

    If ``topic`` or ``inbox`` is omitted, the corresponding table stays empty.
    """
    for table in (MESSAGES, UPLOADS, REPAIRS, ERASURE_REQUESTS):
        Folder(archive.spark, archive.path(table)).create()
    feeds = {records_table(dataset): files.feed(dataset) for dataset in ALL_DATASETS}
    if topic:
        feeds[MESSAGES] = Feed(topic.message_stream())
    if inbox:
        feeds[UPLOADS] = Feed(inbox.upload_stream())

    def append_to_table(table: str) -> int:
        stream, extract_records = feeds[table]
        flow = AppendFlow(
            archive.spark, f"{archive.folder}/flows/{table}", archive.path(table)
        )
        return flow.run(
            Feed(stream, lambda batch: with_archive_names(extract_records(batch)))
        )

    return dict(zip(feeds, parallel_map(archive.spark, append_to_table, feeds)))
