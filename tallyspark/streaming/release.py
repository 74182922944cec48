"""Card rows that wait for their merchant's label, released when it comes.

Three streams arrive side by side: statement files, classifier answers and labels
typed by people. Each is in the order of its own time, but one may run ahead of the
others. The state knows how far each has come, and a row is released once all three
have passed the moment from which its merchant has a label: from then on nothing
that is still to arrive can change the result. So the outcome does not depend on
how arrivals are grouped, or on stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tallyspark.operators import labels, statements
from tallyspark.operators.components import cut_lineage
from tallyspark.sources.tables import InputTables
from tallyspark.streaming.ingest import LANDED_FILES_SCHEMA, arrived_lines
from tallyspark.streaming.state import StateTable, Version



def _columns(**types: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


ANSWERS = _columns(answer_id="long", business_or_person="string", answered_at="timestamp", answer="string", error="string")
OVERRIDES = _columns(override_id="long", business_or_person="string", entered_at="timestamp", category="string")
ROWS = _columns(source_file="string", line_no="integer", business_or_person="string", received_at="timestamp")
RELEASED = T.StructType([*ROWS, *_columns(released_at="timestamp", category="string", source="string")])
CLOCK = _columns(stream="string", at="timestamp")
#: Each stream's landed schema and its time.
STREAMS = {"files": (LANDED_FILES_SCHEMA, "received_at"), "answers": (ANSWERS, "answered_at"),
           "overrides": (OVERRIDES, "entered_at")}


class PendingRowStream:
    """Releases the card rows of landed statements when their merchants have a label.

    ``landing`` has a folder for each of the three streams; ``lines`` holds the statement
    lines by arrival; ``content`` has the merchant map and the categories, known from the
    start. A stream with a folder that stays empty holds everything back until ``finish``.
    """

    def __init__(self, spark: SparkSession, landing: str, lines: str, content: InputTables, work: str,
                 max_files_per_trigger: int = 1):
        self.spark, self.landing, self.lines, self.content = spark, landing, lines, content
        self.checkpoint, self.max_files = os.path.join(work, "checkpoint"), max_files_per_trigger

        def table(name: str, schema: T.StructType) -> StateTable:
            return StateTable(spark, os.path.join(work, name), schema)

        self.answers, self.overrides = table("answers", ANSWERS), table("overrides", OVERRIDES)
        self.clock = table("clock", CLOCK)
        self.waiting, self.released = table("waiting", ROWS), table("released", RELEASED)

    def _arrivals(self) -> DataFrame:
        """All three streams as one, each landed row in the column of its stream."""
        columns = [F.lit(None).cast(schema).alias(name) for name, (schema, _) in STREAMS.items()]
        arrivals = None
        for k, (name, (schema, _)) in enumerate(STREAMS.items()):
            landed = (self.spark.readStream.schema(schema).option("maxFilesPerTrigger", self.max_files)
                      .parquet(os.path.join(self.landing, name)))
            row = F.struct(*[F.col(c) for c in schema.names]).alias(name)
            landed = landed.select(*columns[:k], row, *columns[k + 1:])
            arrivals = landed if arrivals is None else arrivals.unionByName(landed)
        return arrivals

    def run_available(self) -> None:
        """Process everything that has landed and was not seen yet, then stop (restart-safe)."""
        query = (self._arrivals().writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def _process(self, arrived: DataFrame, epoch_id: int) -> None:
        version = (epoch_id, 0)
        arrived = cut_lineage(arrived)
        files, answers, overrides = (arrived.where(F.col(n).isNotNull()).select(f"{n}.*") for n in STREAMS)
        self.answers.write(version, answers)
        self.overrides.write(version, overrides)
        self.clock.write(version, arrived.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("stream"), F.col(f"{n}.{time}").alias("at")) for n, (_, time) in STREAMS.items()
        ])).alias("c")).select("c.*").groupBy("stream").agg(F.max("at").alias("at")))
        seen = {r["stream"]: r["at"] for r in self.clock.all(version).groupBy("stream").agg(
            F.unix_micros(F.max("at")).alias("at")).collect()}
        clean = statements.clean_statements(files, arrived_lines(self.spark, self.lines, files)).join(
            files.select(F.col("file_name").alias("source_file"), "received_at"), "source_file")
        # Rows with the time of the slowest stream may still be on their way.
        times = [seen.get(name) for name in STREAMS]
        known = None if None in times else min(times)
        past = F.unix_micros("released_at") < F.lit(known) if known is not None else F.lit(False)
        self._release(clean.select(*ROWS.names), version, past)

    def finish(self) -> None:
        """Release every waiting row that has a label, given that nothing landed late is still to come."""
        self._release(self.spark.createDataFrame([], ROWS), self.waiting.next_step(), F.lit(True))

    def _release(self, new: DataFrame, version: Version, past) -> None:
        t = self.content
        periods = labels.label_periods(t.merchant_labels, self.answers.all(version), self.overrides.all(version),
                                       t.categories)
        rows = cut_lineage(labels.release_rows(self.waiting.latest(before=version).unionByName(new), periods))
        go = F.col("released_at").isNotNull() & past
        self.released.write(version, rows.where(go))
        self.waiting.write(version, rows.where(~go))

    def rows(self) -> DataFrame:
        """Every card row so far; those still waiting have no ``released_at``."""
        waiting = self.waiting.latest()
        return self.released.all().unionByName(waiting, allowMissingColumns=True).select(*RELEASED.names)
