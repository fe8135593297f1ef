"""Applying a caller-supplied model to file bytes.

A *predictor factory* is a zero-argument callable returning a predictor,
a callable from the file's bytes to a class label (any value; it is
turned into text, ``None`` staying null). A predictor that also has a
``predict_many(list_of_bytes) -> list_of_labels`` method is called once
per Arrow batch instead, which suits models that infer in batches. The factory runs once per
task, so an expensive model or an HTTP session is set up once and reused
for every file of the partition. Files travel to Python in Arrow batches,
bounded by Spark's ``spark.sql.execution.arrow.maxBytesPerBatch`` and, in
the jobs here, by ``batch_rows`` rows, so the memory held per batch stays
small when files are large.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Predictor = Callable[[bytes], Any]
PredictorFactory = Callable[[], Predictor]

LOG_SCHEMA = "image_file string, predicted_class_index string"
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def as_label(value: Any) -> str | None:
    """Turn a predictor's answer into label text; None and NaN stay null."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return str(int(value))
    if isinstance(value, bytes):
        return value.decode("utf-8")
    return str(value)


def predict_contents(predict: Predictor, contents: pd.Series) -> list[str | None]:
    """Labels for a batch of file contents; null content gives a null label."""
    present = [(i, bytes(b)) for i, b in enumerate(contents) if b is not None]
    labels: list[str | None] = [None] * len(contents)
    many = getattr(predict, "predict_many", None)
    answers = many([b for _, b in present]) if many is not None else [predict(b) for _, b in present]
    if len(answers) != len(present):
        raise ValueError(f"predictor returned {len(answers)} labels for {len(present)} files")
    for (i, _), answer in zip(present, answers):
        labels[i] = as_label(answer)
    return labels


def classify_files(
    files: DataFrame,
    make_predictor: PredictorFactory,
    path_col: str = "path",
    content_col: str = "content",
) -> DataFrame:
    """One row per file: ``image_file`` (its path) and ``predicted_class_index``.

    The predictor is called exactly once per file each time the plan runs;
    write the result before using it more than once. A predictor error
    fails the task and, after Spark's retries, the job.
    """

    def predict_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = make_predictor()
        for batch in batches:
            labels = predict_contents(predict, batch["content"])
            yield pd.DataFrame({"image_file": batch["path"], "predicted_class_index": labels})

    selected = files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    return selected.mapInPandas(predict_partition, LOG_SCHEMA)


def predictor_udf(make_predictor: PredictorFactory):
    """A pandas UDF (bytes -> string) that sets the predictor up once per task."""

    @F.pandas_udf("string")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = make_predictor()
        for contents in batches:
            yield pd.Series(predict_contents(fn, contents), dtype=object)

    return predict


def register_predictor(spark: SparkSession, name: str, make_predictor: PredictorFactory):
    """Register the predictor as a SQL function ``name(content) -> string``."""
    return spark.udf.register(name, predictor_udf(make_predictor))


class BatchRows:
    """Context manager bounding the rows per Arrow batch sent to Python."""

    def __init__(self, spark: SparkSession, rows: int | None):
        self.spark, self.rows, self.saved = spark, rows, None

    def __enter__(self):
        if self.rows:
            self.saved = self.spark.conf.get(ARROW_BATCH_CONF, None)
            self.spark.conf.set(ARROW_BATCH_CONF, str(self.rows))
        return self

    def __exit__(self, *exc):
        if self.rows:
            if self.saved is None:
                self.spark.conf.unset(ARROW_BATCH_CONF)
            else:
                self.spark.conf.set(ARROW_BATCH_CONF, self.saved)
        return False


Transport = Callable[[str, bytes, dict[str, str]], bytes]


def _urllib_transport(timeout: float) -> Transport:
    import urllib.request

    def post(url: str, body: bytes, headers: dict[str, str]) -> bytes:
        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.read()

    return post


class HttpPredictor:
    """Posts the bytes as multipart field ``field`` and returns ``reply_key`` of
    the JSON reply. Non-2xx replies and timeouts raise, failing the job
    before any file is moved. ``transport`` can be replaced (tests, custom
    clients); by default ``urllib`` is used."""

    def __init__(
        self,
        url: str,
        field: str = "file",
        reply_key: str = "class_id",
        timeout: float = 30.0,
        transport: Transport | None = None,
    ):
        self.url, self.field, self.reply_key = url, field, reply_key
        self.transport = transport or _urllib_transport(timeout)

    def __call__(self, content: bytes) -> Any:
        boundary = uuid.uuid4().hex
        head = (
            f"--{boundary}\r\nContent-Disposition: form-data; name=\"{self.field}\"; filename=\"{self.field}\"\r\n"
            "Content-Type: application/octet-stream\r\n\r\n"
        ).encode()
        body = head + content + f"\r\n--{boundary}--\r\n".encode()
        reply = self.transport(self.url, body, {"Content-Type": f"multipart/form-data; boundary={boundary}"})
        return json.loads(reply)[self.reply_key]


def http_predictor_factory(url: str, **kwargs: Any) -> PredictorFactory:
    """Factory for :class:`HttpPredictor`, one client per task."""
    return lambda: HttpPredictor(url, **kwargs)
