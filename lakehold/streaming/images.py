"""Streaming classify-and-route.

New files in the source folder (directly in it or one folder below) are
classified and moved as they arrive. Routing decisions are stateful:
files are keyed by their destination ``<prefix>/<class>/<name>``, and the
streaming state store remembers which files claimed each destination, so
every micro-batch only touches the state of its own destinations (spread
over the executors and kept in the checkpoint) instead of re-reading
earlier batches. For each destination:

- the first file to claim it is moved there;
- when a later file claims it too, both are refused: the new one stays in
  place and the earlier one is moved back to where it came from;
- further claimants are refused as well.

Each micro-batch writes its decisions once to a new folder under the
checkpoint (the only evaluation of the predictions), then writes the
batch's prediction log to ``<log root>/predicted_images_log/<yyyyMMdd>/
batch-<id>-<attempt>`` and performs the moves, both read from the written
decisions. Moves are idempotent, so a batch replayed after a crash (same
batch id, same files, state restored from the checkpoint) finishes without
moving a file twice. The result after all batches equals one batch run
over all files, provided the predictor gives a file the same class on
every call.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from lakehold.functions.paths import route_destination
from lakehold.operators.classify import BatchRows, PredictorFactory, classify_files
from lakehold.operators.relocate import relocate
from lakehold.operators.writers import run_log_path
from lakehold.plans.images import today
from lakehold.sources.files import binary_stream
from lakehold.tuning import SMALL_FILES, session_settings

DECISION_SCHEMA = "image_file string, predicted_class_index string, destination string, action string"
# Per destination: its first claimant and how many files have claimed it.
CLAIMS_STATE_SCHEMA = "first_file string, claimants long"


def decide_routes(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Decide the moves of one destination from this batch's claimants and the state.

    Actions: ``move`` (sole claimant), ``refuse`` (shared destination) and
    ``return`` (an earlier sole claimant whose destination is now shared).
    The file stream delivers each file once, so the state needs only the
    first claimant and a count, whatever the number of claimants. A replayed
    batch starts again from the state before it.
    """
    (destination,) = key
    first, claimed = state.get if state.exists else (None, 0)
    new = pd.concat(list(batches), ignore_index=True).drop_duplicates("image_file")
    if new.empty:
        return
    parts = destination.split("/")
    if len(parts) != 3 or parts[1] in ("", ".", ".."):
        # The label cannot be a folder name: refuse rather than leave the output folder.
        yield new[["image_file", "predicted_class_index"]].assign(destination=destination, action="refuse")
        return
    total = claimed + len(new)
    state.update((first if claimed else new["image_file"].iloc[0], total))
    out = new[["image_file", "predicted_class_index"]].assign(destination=destination)
    if total == 1:
        yield out.assign(action="move")
        return
    yield out.assign(action="refuse")
    if claimed == 1:
        yield pd.DataFrame(
            {"image_file": [first], "predicted_class_index": [None], "destination": [destination], "action": ["return"]}
        )


def routed_decisions(files: DataFrame, make_predictor: PredictorFactory) -> DataFrame:
    """Streaming decisions for a stream of files: classify, then decide per destination."""
    labels = classify_files(files, make_predictor)
    routed = labels.withColumn(
        "destination", route_destination(None, "image_file", "predicted_class_index")
    )
    return routed.groupBy("destination").applyInPandasWithState(
        decide_routes, DECISION_SCHEMA, CLAIMS_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def classify_and_route_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    log_root: str,
    checkpoint: str,
    make_predictor: PredictorFactory,
    *,
    run_date: str | None = None,
    batch_rows: int | None = 64,
    max_files_per_trigger: int | None = 10_000,
    timeout_s: float | None = None,
) -> None:
    """Process the files that arrived since the last run, then stop (``availableNow``).

    ``max_files_per_trigger`` bounds each micro-batch, and with it the rows
    one destination's group can hold in a task.
    """
    run_date = run_date or today()
    reports = f"{checkpoint.rstrip('/')}/route-reports"
    root = out_root.rstrip("/") + "/"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        attempt = f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("error").parquet(f"{reports}/{attempt}/decisions")
        decisions = session.read.parquet(f"{reports}/{attempt}/decisions")
        claims = decisions.where(F.col("action") != "return")
        claims.select("image_file", "predicted_class_index").write.mode("error").parquet(
            run_log_path(log_root, run_date, attempt)
        )
        forward = decisions.where(F.col("action") == "move").select(
            F.col("image_file").alias("source"), F.concat(F.lit(root), "destination").alias("destination")
        )
        back = decisions.where(F.col("action") == "return").select(
            F.concat(F.lit(root), "destination").alias("source"), F.col("image_file").alias("destination")
        )
        relocate(forward.unionByName(back)).write.mode("error").parquet(f"{reports}/{attempt}/moves")
        failed = session.read.parquet(f"{reports}/{attempt}/moves").where("status = 'failed'")
        if (first := failed.first()) is not None:
            # The batch isn't committed, so the next run repeats it; moves that succeeded stay as they are.
            raise OSError(f"{failed.count()} files could not be moved, such as {first.source}: {first.error}")

    # A file stream lists and reads each batch with the settings that its session has at that time.
    with session_settings(spark, SMALL_FILES):
        stream = routed_decisions(binary_stream(spark, source_dir, max_files_per_trigger), make_predictor)
        with BatchRows(spark, batch_rows):
            query = (
                stream.writeStream.foreachBatch(per_batch)
                .option("checkpointLocation", checkpoint)
                .outputMode("append")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError(f"classification stream over {source_dir} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
