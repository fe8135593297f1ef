"""Analyses of the classification logs (one folder per run, flattened to rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.functions.paths import file_name_of, route_destination
from lakehold.sources.readers import read_table_file

# Default root under which the routing plan places classified images.
OUTPUT_ROOT = "s3a://lake-curated-demo/classified/"


def latest_prediction_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image's class from its newest run (greatest run_date, then run_id).

    Several log rows of that run resolve to the greatest class, null lowest.
    One partially aggregated ``max(struct)``, so a much-logged image is
    never gathered into one task.
    """
    log = read_table_file(spark, tables_dir, "prediction_log")
    best = log.groupBy("image_file").agg(
        F.max(F.struct("run_date", "run_id", "predicted_class_index")).alias("_b")
    )
    return best.select("image_file", "_b.run_date", "_b.run_id", "_b.predicted_class_index")


def class_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images given two or more different classes over all runs."""
    log = read_table_file(spark, tables_dir, "prediction_log")
    per_image = log.groupBy("image_file").agg(
        F.count_distinct("run_id").alias("run_cnt"),
        F.count_distinct("predicted_class_index").alias("class_cnt"),
    )
    return per_image.where(F.col("class_cnt") >= 2)


def class_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files per class in each run (null class as its own group)."""
    log = read_table_file(spark, tables_dir, "prediction_log")
    return log.groupBy("run_id", "predicted_class_index").agg(
        F.max("run_date").alias("run_date"), F.count_distinct("image_file").alias("file_cnt")
    ).select("run_id", "predicted_class_index", "run_date", "file_cnt")


def repeated_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files logged more than once in one run, and how many classes they got."""
    log = read_table_file(spark, tables_dir, "prediction_log")
    per_file = log.groupBy("run_id", "image_file").agg(
        F.count(F.lit(1)).alias("row_cnt"), F.count_distinct("predicted_class_index").alias("class_cnt")
    )
    return per_file.where(F.col("row_cnt") >= 2)


def route_plan(spark: SparkSession, tables_dir: str, output_root: str = OUTPUT_ROOT) -> DataFrame:
    """Destination URI of every logged prediction under ``output_root``."""
    log = read_table_file(spark, tables_dir, "prediction_log")
    return log.select(
        "run_id",
        "image_file",
        "predicted_class_index",
        route_destination(output_root, "image_file", "predicted_class_index").alias("destination"),
    )


def predicted_classes_by_product_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the images of each predicted class spread over the product groups of their articles.

    Each image counts once, with the class of its newest run. Its article is named by the first ten
    digits in a row of its file name; images of unknown articles have a null group.
    """
    article = F.nullif(F.regexp_extract(file_name_of("image_file"), "[0-9]{10}", 0), F.lit(""))
    images = latest_prediction_per_image(spark, tables_dir).select("predicted_class_index", article.alias("article_id"))
    groups = read_table_file(spark, tables_dir, "articles").groupBy("article_id").agg(F.min("product_group_name").alias("product_group_name"))
    counted = images.join(groups, "article_id", "left").groupBy("predicted_class_index", "product_group_name").agg(F.count(F.lit(1)).alias("image_cnt"))
    of_class = F.sum("image_cnt").over(Window.partitionBy("predicted_class_index"))
    return counted.withColumn("class_share", F.col("image_cnt") / of_class)


def predictor_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of every class in each run, against the classes that people gave.

    Files on whose class people disagree, or that they couldn't tell, are left out.
    """
    labels = read_table_file(spark, tables_dir, "image_labels").select("image_file", F.trim("labelled_class").alias("class"))
    agreed = labels.groupBy("image_file").agg(F.min("class").alias("true_class"), F.max("class").alias("other")).where("true_class = other")
    log = read_table_file(spark, tables_dir, "prediction_log")
    predicted = log.groupBy("run_date", "run_id", "image_file").agg(F.max("predicted_class_index").alias("predicted"))
    judged = predicted.join(agreed, "image_file").select("run_date", "run_id", "true_class", "predicted")
    # A file counts for its true class and for the predicted one; once for both if they are the same.
    hit = F.coalesce(F.col("true_class") == F.col("predicted"), F.lit(False))
    true_side = F.struct(F.col("true_class").alias("class"), F.lit(1).alias("labelled"), hit.cast("int").alias("predicted"))
    other_side = F.struct(F.col("predicted").alias("class"), F.lit(0).alias("labelled"), F.lit(1).alias("predicted"))
    sides = F.when(hit | F.col("predicted").isNull(), F.array(true_side)).otherwise(F.array(true_side, other_side))
    each = judged.select("run_date", "run_id", F.inline(sides))
    counted = each.groupBy("run_date", "run_id", "class").agg(
        F.sum("labelled").alias("labelled_cnt"), F.sum("predicted").alias("predicted_cnt"), F.sum(F.col("labelled") * F.col("predicted")).alias("correct_cnt")
    )
    share = lambda of: F.try_divide("correct_cnt", of)
    return counted.withColumn("precision", share("predicted_cnt")).withColumn("recall", share("labelled_cnt"))


# Reference SQL (DuckDB, tables as views under their names) for the analyses above.

NEWEST_CLASS_PER_IMAGE_SQL = """
SELECT image_file, run_date, run_id, predicted_class_index FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY image_file
    ORDER BY run_date DESC, run_id DESC, predicted_class_index DESC NULLS LAST) = 1
"""

IMAGES_WITH_CHANGED_CLASS_SQL = """
SELECT image_file, CAST(count(DISTINCT run_id) AS BIGINT) AS run_cnt,
    CAST(count(DISTINCT predicted_class_index) AS BIGINT) AS class_cnt
FROM prediction_log GROUP BY image_file HAVING count(DISTINCT predicted_class_index) >= 2
"""

FILES_PER_CLASS_AND_RUN_SQL = """
SELECT run_id, predicted_class_index, max(run_date) AS run_date, CAST(count(DISTINCT image_file) AS BIGINT) AS file_cnt
FROM prediction_log GROUP BY run_id, predicted_class_index
"""

REPEATED_PREDICTIONS_SQL = """
SELECT run_id, image_file, CAST(count(*) AS BIGINT) AS row_cnt,
    CAST(count(DISTINCT predicted_class_index) AS BIGINT) AS class_cnt
FROM prediction_log GROUP BY run_id, image_file HAVING count(*) >= 2
"""

LOGGED_DESTINATIONS_SQL = """
SELECT run_id, image_file, predicted_class_index,
    's3a://lake-curated-demo/classified/' || substr(regexp_extract(image_file, '[^/]*$'), 1, 3) || '/'
        || coalesce(predicted_class_index, 'None') || '/' || regexp_extract(image_file, '[^/]*$') AS destination
FROM prediction_log
"""

CLASSES_BY_GROUP_SQL = """
WITH newest AS (
    SELECT image_file, predicted_class_index, row_number() OVER (
        PARTITION BY image_file ORDER BY run_date DESC, run_id DESC, predicted_class_index DESC NULLS LAST) AS n
    FROM prediction_log),
images AS (
    SELECT predicted_class_index, regexp_extract(regexp_extract(image_file, '[^/]*$'), '[0-9]{10}') AS article_id FROM newest WHERE n = 1),
groups AS (SELECT article_id, min(product_group_name) AS product_group_name FROM articles GROUP BY article_id)
SELECT predicted_class_index, product_group_name, count(*) AS image_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY predicted_class_index) AS class_share
FROM images LEFT JOIN groups USING (article_id) GROUP BY predicted_class_index, product_group_name
"""

ACCURACY_PER_CLASS_SQL = """
WITH agreed AS (
    SELECT image_file, min(trim(labelled_class)) AS true_class FROM image_labels WHERE labelled_class IS NOT NULL
    GROUP BY image_file HAVING count(DISTINCT trim(labelled_class)) = 1),
judged AS (
    SELECT run_date, run_id, true_class, max(predicted_class_index) AS predicted
    FROM prediction_log JOIN agreed USING (image_file) GROUP BY run_date, run_id, image_file, true_class),
classes AS (SELECT run_date, run_id, true_class AS class FROM judged UNION SELECT run_date, run_id, predicted FROM judged WHERE predicted IS NOT NULL)
SELECT c.run_date, c.run_id, class, count(*) FILTER (WHERE true_class = class) AS labelled_cnt,
    count(*) FILTER (WHERE predicted = class) AS predicted_cnt,
    count(*) FILTER (WHERE true_class = class AND predicted = class) AS correct_cnt,
    correct_cnt / nullif(predicted_cnt, 0) AS precision, correct_cnt / nullif(labelled_cnt, 0) AS recall
FROM classes c JOIN judged j ON c.run_date = j.run_date AND c.run_id = j.run_id GROUP BY ALL
"""
