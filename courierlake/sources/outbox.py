"""Batches of messages in a text folder, each sent exactly once however often a job runs.

A batch has a label, such as the snapshot it was made from. Its messages are written to a folder of their own and
count as sent from the moment the batch is published (:mod:`courierlake.sources.versions`). A run that fails
before leaves nothing that a reader sees, and the next run sends the batch again; a batch already sent is skipped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from courierlake.sources.versions import VersionedTables

MESSAGES = "messages"


class Outbox:
    """The batches sent below ``root``, numbered from 1 in the order of sending."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._batches = VersionedTables(spark, root)

    def sent(self) -> list[str]:
        """Labels of the batches that were sent, in order."""
        return [self._batches.version(number).label for number in self._batches.numbers()]

    def send(self, label: str, payloads: DataFrame) -> bool:
        """Send a batch, one line for each row of the only column; False if it was sent before."""
        if label in self.sent():
            return False
        path = posixpath.join(self._batches.new_run(), MESSAGES)
        payloads.write.text(path)
        self._batches.publish({MESSAGES: path}, label)
        return True

    def messages(self) -> DataFrame:
        """All messages sent so far: ``payload``."""
        paths = [
            posixpath.join(self.root, self._batches.version(number).tables[MESSAGES]) for number in self._batches.numbers()
        ]
        if not paths:
            return self.spark.createDataFrame([], "payload string")
        return self.spark.read.text(paths).withColumnRenamed("value", "payload")
