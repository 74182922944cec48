"""Running a caller-supplied classifier over unlabelled merchants.

The classifier is any Python function ``(business_or_person, description,
instructions) -> label text``; it typically calls a hosted model. It runs once
per distinct merchant (the requests table already has one row per merchant),
batched per partition with ``mapInPandas``; a failure is caught per merchant
and recorded as an error instead of failing the job. The number of partitions
bounds how many calls run at once.

Calls cost time and money, and Spark repeats tasks: after a lost executor, or when a
result is read twice. With a reply log every reply is saved in a shared folder as soon
as it comes, and whoever needs it again reads it there instead of asking.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

ANSWER_SCHEMA = ("business_or_person string, description string, answer string, "
                 "error string, answered_at timestamp")


class ReplyLog:
    """Replies in a folder that all executors reach, one small file for each merchant.

    ``folder`` is a path or URI. A reply is written under a name of its own and then
    renamed, so a reader never sees half of it.
    """

    def __init__(self, folder: str):
        self._store, self._path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))

    def _file(self, merchant: str) -> str:
        name = hashlib.sha256(merchant.encode()).hexdigest()
        return f"{self._path}/{name[:2]}/{name}.json"

    def read(self, merchant: str) -> tuple[str | None, str | None] | None:
        """The saved (answer, error), or None if nobody has asked yet."""
        path = self._file(merchant)
        if self._store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self._store.open_input_stream(path) as source:
            saved = json.loads(source.read())
        return saved["answer"], saved["error"]

    def write(self, merchant: str, answer: str | None, error: str | None) -> None:
        path = self._file(merchant)
        self._store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        own = f"{path}.{uuid.uuid4().hex}"
        with self._store.open_output_stream(own) as sink:
            sink.write(json.dumps({"merchant": merchant, "answer": answer, "error": error}).encode())
        self._store.move(own, path)


def classifier_instructions(categories: DataFrame) -> Column:
    """The fixed instructions sent with every request, naming the valid categories."""
    names = categories.agg(F.array_join(F.array_sort(F.collect_set("category")), ", ")).scalar()
    return F.concat(
        F.lit("Assign the purchase to exactly one of these spending categories: "), names,
        F.lit(". Reply with the category name only, or 'no category' if none fits."))


def classifier_prompts(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Requests with the instructions."""
    return requests.select(
        "business_or_person", "description",
        classifier_instructions(categories).alias("instructions"))


def classify_merchants(requests: DataFrame, categories: DataFrame,
                       classify: Callable[[str, str, str], str | None],
                       parallelism: int | None = None, log_folder: str | None = None) -> DataFrame:
    """One answer row per requested merchant: the raw reply or the failure's text.

    With ``log_folder`` each merchant is asked about once, however often tasks or the
    whole run are repeated with that folder; failures are remembered like replies.
    """
    prompts = classifier_prompts(requests, categories)
    if parallelism:
        prompts = prompts.repartition(parallelism, "business_or_person")

    def reply_to(merchant: str, description: str, instructions: str) -> tuple[str | None, str | None]:
        try:
            return classify(merchant, description, instructions), None
        except Exception as exc:
            return None, str(exc) or type(exc).__name__

    def run(batches):
        log = ReplyLog(log_folder) if log_folder else None
        for pdf in batches:
            replies = []
            for prompt in zip(pdf["business_or_person"], pdf["description"], pdf["instructions"]):
                reply = log.read(prompt[0]) if log else None
                if reply is None:
                    reply = reply_to(*prompt)
                    if log:
                        log.write(prompt[0], *reply)
                replies.append(reply)
            yield pd.DataFrame({
                "business_or_person": pdf["business_or_person"],
                "description": pdf["description"],
                "answer": [answer for answer, _ in replies], "error": [error for _, error in replies],
                "answered_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
            })

    return prompts.select("business_or_person", "description", "instructions").mapInPandas(
        run, ANSWER_SCHEMA)
